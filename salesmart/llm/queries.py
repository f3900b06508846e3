"""Named corpus queries over a folder of Parquet tables.

Each applies one operator to its whole table and returns a row per document (or
vector, or piece) with counts and digests, so results can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.byte_bpe import decode, encode
from salesmart.llm.exact_dedup import exact_duplicates, without_spaces
from salesmart.llm.fingerprints import compare_with_next
from salesmart.llm.language_model import score_texts
from salesmart.llm.manifest import prove_rows, proven_root, record_digest, siblings_digest
from salesmart.llm.near_vectors import near_vectors
from salesmart.llm.ngram_join import similar_documents
from salesmart.llm.packing import pack_documents
from salesmart.llm.quality import fit_quality, with_quality
from salesmart.llm.relative_lz import remove_repeated_words
from salesmart.llm.secrets import BASE_RULES, MORE_RULES, find_secrets, spans_text
from salesmart.llm.suffix_dedup import remove_repeated_bytes
from salesmart.llm.token_alignment import align_tokenizers


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes that each document loses to strings of 50 bytes held by smaller documents."""
    docs = documents(spark, folder).select("doc_id", "text")
    found = remove_repeated_bytes(docs)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda sum, run: sum + run["end"] - run["start"])
    return found.select(
        "doc_id",
        (F.octet_length("kept") + removed).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document loses to windows of 50 words held by smaller documents."""
    found = remove_repeated_words(documents(spark, folder).select("doc_id", "text"))
    return found.select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts per basic kind and all spans."""
    rules = BASE_RULES + MORE_RULES
    found = find_secrets(documents(spark, folder), rules)
    places = F.transform("secrets", lambda s: s["place"])
    counts = [
        (F.size("secrets") - F.size(F.array_remove(places, place))).cast("long").alias(f"n_{rule.kind}")
        for place, rule in enumerate(BASE_RULES)
    ]
    base = F.filter("secrets", lambda s: s["place"] < len(BASE_RULES))
    return found.select(
        "doc_id",
        *counts,
        F.sha2(spans_text(base, rules).cast("binary"), 256).alias("base_sha256"),
        spans_text(F.col("secrets"), rules).alias("spans"),
    )


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into windows of at most 2048 tokens, a row per piece."""
    return pack_documents(documents(spark, folder), with_ids=False)


def ngram_join(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of word 5-grams are similar."""
    return similar_documents(documents(spark, folder))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """MinHash fingerprints of each document, its edited text, and their likeness."""
    return compare_with_next(documents(spark, folder))


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings of the same label."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def byte_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of each document, and the text that decoding them gives."""
    encoded = encode(documents(spark, folder))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode("ids"), 256).alias("decoded_sha256"),
    )


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of each document, with every tenth held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_texts(documents(spark, folder).withColumn("held_out", held_out), "held_out")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, by rules learned from three quarters of the labels."""
    docs = documents(spark, folder).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    scored = with_quality(docs, fit_quality(docs, labels))
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of texts that are equal but for white space, and the one that stays."""
    digest = F.sha2(without_spaces("text").cast("binary"), 256)
    found = exact_duplicates(documents(spark, folder).withColumn("text_sha256", digest), carry=["text_sha256"])
    return found.select("doc_id", "keep_id", "group_size", "kept", "rest.text_sha256")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in each document."""
    aligned = align_tokenizers(documents(spark, folder))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in a Merkle manifest, and whether tampering with a fifth of them shows."""
    docs = documents(spark, folder)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    text = F.when(changed, F.translate("text", upper, upper.lower())).otherwise(F.col("text"))
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    docs = docs.withColumn("received", record_digest(*fields, text))
    proven = prove_rows(docs, record_digest(*fields, F.col("text")), carry=["received"])
    return proven.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        siblings_digest("proof").alias("proof_sha256"),
        proven_root(F.col("rest.received"), "proof").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
