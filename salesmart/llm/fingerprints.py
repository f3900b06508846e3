"""MinHash fingerprints of documents, and near duplicates found through them.

A fingerprint keeps, for each of many universal hash functions, the smallest value over
a text's word 5-grams; the share of equal places estimates the Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.blocks import block_count, flat_text
from salesmart.llm.ngram_join import shingle_sets
from salesmart.session import checkpoint_root

PERMUTATIONS = 128
BAND = 4
SIMILARITY = 0.8
# Documents of one band that are compared at once with as many others.
PART = 1000
_random = np.random.default_rng(1)
_FACTORS = _random.integers(1, 1 << 32, PERMUTATIONS, np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, PERMUTATIONS, np.uint32)


def signatures(texts: list[str | None]) -> np.ndarray:
    """One row of ``PERMUTATIONS`` 16-bit minima per text; texts without words have only the largest."""
    out = np.full((len(texts), PERMUTATIONS), 0xFFFF, np.uint16)
    sets, starts = shingle_sets(*flat_text(pa.chunked_array([pa.array(texts, pa.large_string())])))
    held = np.flatnonzero(np.diff(starts))
    values = (sets >> np.uint64(32)).astype(np.uint32)
    bounds = np.append(starts[:-1][held], len(values))
    for at in range(0, len(held), 64):
        low, high = bounds[at], bounds[min(at + 64, len(held))]
        part, first = values[low:high], bounds[at : min(at + 64, len(held))] - low
        for which, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
            least = np.minimum.reduceat(part * factor + shift, first)
            # The low bits of a minimum are still random, the high ones are all near 0.
            out[held[at : at + 64], which] = np.minimum(least & np.uint32(0xFFFF), 0xFFFE)
    return out


def _likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a == b).mean(axis=1)


Row = tuple[int | None, str]
_NAMES = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.float64(), pa.float64()]


def _compared(rows: list[Row]) -> dict[str, pa.Array]:
    """Every row but the last against its edited text and the row behind it."""
    texts = [text for _, text in rows]
    cut = [len(text) // 3 for text in texts]
    edited = [text[: len(text) - k] + after[:k] for text, after, k in zip(texts, texts[1:], cut)]
    own, changed = signatures(texts), signatures(edited)
    values = [
        [doc for doc, _ in rows[:-1]],
        [len(text) for text in texts[:-1]],
        edited,
        [row.tobytes() for row in own[:-1]],
        [row.tobytes() for row in changed],
        _likeness(own[:-1], changed),
        _likeness(own[:-1], own[1:]),
    ]
    return dict(zip(_NAMES, map(pa.array, values, _TYPES)))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and compare it with an edited text and with the next document.

    Documents are taken by descending doc_id (those without one last) and in a ring.  The
    edited text has its last third of code points replaced by the first as many of the
    next document.  Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (0 to 1).

    A null text counts as empty; texts without words have equal fingerprints, unlike any
    other.  A single document is its own next one.  An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    order = F.desc_nulls_last("doc_id")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    count = block_count(docs)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows with their next one; the first and last of a partition go out as they are."""
        held: list[Row] = []
        first = None
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                held += zip(part["doc_id"].to_pylist(), part["text"].to_pylist())
                first = first or held[0]
                if len(held) > 1:
                    found = _compared(held)
                    size = len(held) - 1
                    yield pa.record_batch(found | {"edge": pa.nulls(size, pa.int32()), "text": pa.nulls(size, pa.string())})
                held = held[-1:]
        if first:
            edges = {n: pa.nulls(2, t) for n, t in zip(_NAMES, _TYPES)}
            edges["doc_id"] = pa.array([first[0], held[0][0]], pa.int64())
            edges |= {"edge": pa.array([0, 1], pa.int32()), "text": pa.array([first[1], held[0][1]])}
            yield pa.record_batch(edges)

    def close(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare the last row of each partition with the first of the next one."""
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.record_batch(_compared([(row["doc_id"], row["text"]), (row["next_id"], row["next_text"])]))

    columns = "doc_id long, n_chars long, edited string, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"
    hashed = F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256")
    final = ["doc_id", "n_chars", hashed, *_NAMES[3:]]
    found = (
        rows.repartitionByRange(count, order)
        .sortWithinPartitions(order)
        .mapInArrow(compare, columns + ", edge int, text string")
        .select(*final, "edge", "text", F.spark_partition_id().alias("part"))
        .checkpoint()
    )
    # Only the numbers of the partitions are put in order in one place, not their texts.
    edges = found.where("edge is not null").select("doc_id", "edge", "text", "part")
    parts = sorted(row.part for row in edges.where("edge = 0").select("part").collect())
    following = docs.sparkSession.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), "part int, next int")
    firsts = edges.where("edge = 0").select(F.col("part").alias("next"), F.col("doc_id").alias("next_id"), F.col("text").alias("next_text"))
    lasts = edges.where("edge = 1").join(following, "part").join(firsts, "next")
    closed = lasts.select("doc_id", "text", "next_id", "next_text").mapInArrow(close, columns).select(*final)
    both = found.where("edge is null").select(closed.columns).union(closed)
    return both.withColumns({c: F.lower(F.hex(c)) for c in ("fingerprint", "edited_fingerprint")})


def _alike(table: pa.Table) -> pa.Table:
    """Similar pairs of a document marked ``apart`` and one that is not."""
    ids, apart = table["doc_id"].to_numpy(), table["apart"].to_numpy()
    values, starts = shingle_sets(*flat_text(table["text"]))
    codes, sizes = np.unique(values, return_inverse=True)[1], np.diff(starts)
    held = np.zeros(len(values), bool)
    a, b, likeness = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
    for at in np.flatnonzero(apart):
        own = codes[starts[at] : starts[at + 1]]
        held[own] = True
        both = np.add.reduceat(held[codes], starts[:-1], dtype=np.int64)
        held[own] = False
        share = both / (sizes + sizes[at] - both)
        found = np.flatnonzero((share >= SIMILARITY) & ~apart & (ids != ids[at]))
        a.append(np.maximum(ids[found], ids[at]))
        b.append(np.minimum(ids[found], ids[at]))
        likeness.append(share[found])
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b), "similarity": np.concatenate(likeness)})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Pairs of similar documents, so that all similar ones are linked.

    Texts whose fingerprints agree in a band of ``BAND`` places are candidates; pairs
    (a, b), b smaller, with a true Jaccard similarity of at least 0.8 are returned as
    ``a``, ``b`` and ``similarity``.  Each document is compared with the smallest one of
    its band, and if they are not similar, with all others there.  Two documents that are
    both similar to the smallest one may be returned with that one only, so a group of
    copies gives one pair a document.  Null and blank texts, and rows without a doc_id,
    are in no pair.
    """
    checkpoint_root(docs.sparkSession)

    def banded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = signatures(batch["text"].to_pylist()).view(np.int64)
            keys = pa.FixedSizeListArray.from_arrays(pa.array(bands.ravel()), bands.shape[1])
            yield pa.record_batch({"doc_id": batch["doc_id"], "bands": keys.cast(pa.list_(pa.int64()))})

    def verified(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [shingle_sets(*flat_text(pa.chunked_array([batch[c]]))) for c in ("text", "other")]
            likeness = []
            for at in range(batch.num_rows):
                a, b = (values[starts[at] : starts[at + 1]] for values, starts in sides)
                both = len(np.intersect1d(a, b, assume_unique=True))
                likeness.append(both / (len(a) + len(b) - both))
            yield pa.record_batch({"a": batch["a"], "b": batch["b"], "similarity": pa.array(likeness, pa.float64())})

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    docs = docs.where(F.col("doc_id").isNotNull() & F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    seats = docs.mapInArrow(banded, "doc_id long, bands array<long>").select("doc_id", F.posexplode("bands").alias("band", "key"))
    seats = seats.distinct().checkpoint()
    least = seats.groupBy("band", "key").agg(F.min("doc_id").alias("b"))
    seats = seats.join(least, ["band", "key"]).where("doc_id > b").withColumnRenamed("doc_id", "a")
    pairs = seats.select("a", "b").distinct().join(docs.withColumnRenamed("doc_id", "a"), "a")
    pairs = pairs.join(docs.select(F.col("doc_id").alias("b"), F.col("text").alias("other")), "b")
    near = pairs.select("a", "b", "text", "other").mapInArrow(verified, "a long, b long, similarity double")
    near = near.where(F.col("similarity") >= SIMILARITY).checkpoint()

    # A grid of parts: those unlike their smallest document in rows, everyone in columns.
    known = near.select("a", "b", F.lit(False).alias("apart")).distinct()
    seats = seats.join(known, ["a", "b"], "left").select("band", "key", F.col("a").alias("doc_id"), F.coalesce("apart", F.lit(True)).alias("apart"))
    sizes = seats.groupBy("band", "key").agg(F.count("*").alias("present"), F.count_if("apart").alias("unlike"))
    seats = seats.join(sizes.where("unlike > 0 and present > 1"), ["band", "key"])
    place, rows, columns = F.xxhash64("doc_id"), F.ceil(F.col("unlike") / PART), F.ceil(F.col("present") / PART)
    each = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), count - 1))
    across = seats.where("apart").select("band", "key", "doc_id", "apart", F.pmod(place, rows).alias("row"), each(columns).alias("column"))
    down = seats.select("band", "key", "doc_id", F.lit(False).alias("apart"), each(rows).alias("row"), F.pmod(place, columns).alias("column"))
    tables = across.union(down).join(docs, "doc_id").groupBy("band", "key", "row", "column")
    found = near.union(tables.applyInArrow(_alike, "a long, b long, similarity double"))
    return found.groupBy("a", "b").agg(F.max("similarity").alias("similarity"))
