"""Exact duplicates by a 128-bit hash of each text, with the bytes compared behind it.

Rows are grouped by hash.  Within a hash the least and the greatest text are compared,
which takes two texts at a time however many rows share it: if they are equal, so are all
between them.  Hashes that hold different texts, which chance hardly ever makes, are
divided by the texts themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import work_dir

# ASCII white space: characters that do not count when texts are compared.
SPACES = " \t\n\v\f\r"


def without_spaces(text: str | Column) -> Column:
    """The text without ASCII white space; a null text is empty."""
    return F.coalesce(F.translate(text, SPACES, ""), F.lit(""))


def content_hash(text: Column) -> Column:
    """128 bits that equal texts share."""
    return F.unhex(F.md5(text.cast("binary")))


def exact_duplicates(
    docs: DataFrame, carry: Sequence[str] = (), hashed: Callable[[Column], Column] = content_hash
) -> DataFrame:
    """Mark the row to keep of each group of texts that differ in white space only.

    Returns a row per row of ``docs``: ``doc_id``, ``keep_id`` (the doc_id of the row that
    stays), ``group_size``, ``kept``, and the columns named in ``carry`` in a struct
    ``rest``.  The row with the longest text stays, of those the one with the smallest
    doc_id.

    Null texts count as empty, and empty texts are equal.  Rows may share a doc_id or have
    none (which counts as the largest); exactly one row of a group stays.  An empty table
    gives no rows.  ``hashed`` makes the hash of a text.
    """
    work = work_dir(docs.sparkSession, "exact-duplicates")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return docs.sparkSession.read.parquet(f"{work}/{name}")

    bare = without_spaces("text")
    texts = docs.select(hashed(bare).alias("hash"), bare.alias("bare"))
    compared = texts.groupBy("hash").agg(F.min("bare").alias("least"), F.max("bare").alias("greatest"))
    shared = written(compared.where("least != greatest").select("hash"), "shared")

    rows = docs.select(
        hashed(bare).alias("hash"),
        F.length(F.coalesce("text", F.lit(""))).alias("length"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.struct(F.lit(0).alias("_"), *carry).alias("rest"),
        F.monotonically_increasing_id().alias("row"),
        bare.alias("bare"),
    )
    if shared.isEmpty():
        rows = rows.withColumn("bare", F.lit(""))
    else:
        told_apart = shared.withColumn("told_apart", F.lit(True))
        rows = rows.join(told_apart, "hash", "left").withColumn("bare", F.expr("if(told_apart, bare, '')")).drop("told_apart")
    # Row numbers hold from here on: they are stored.
    rows = written(rows, "rows")

    first = F.min(F.struct(-F.col("length"), F.col("doc_id").isNull(), "doc_id", "row"))
    groups = rows.groupBy("hash", "bare").agg(F.count("*").alias("group_size"), first.alias("first"))
    groups = groups.where("group_size > 1").select("hash", "bare", "group_size", "first.doc_id", "first.row")
    # Stored, the groups are dealt out anew for the join, so that Spark can split a large one.
    groups = written(groups, "groups").withColumnsRenamed({"doc_id": "keep_id", "row": "keep_row"})
    return rows.join(groups, ["hash", "bare"], "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(True)).alias("kept"),
        *([F.col("rest").dropFields("_").alias("rest")] if carry else []),
    )
