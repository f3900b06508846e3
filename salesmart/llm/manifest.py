"""A Merkle manifest of a table: one digest that vouches for every row.

Each row is a leaf.  The leaves of a group (such as a source) form a tree in which up to 16
neighbours become one node, and the trees' tops form another one.  Only every third level is
stored.  To prove a row, the levels between are computed again from the stored nodes below
them, one aligned subtree at a time, and dropped once the row's siblings have been read off.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.session import work_dir

RUN = 16
STORED_EVERY = 3
# Nodes of a stored level under one node of the next.
SUBTREE = RUN**STORED_EVERY

NODE_SCHEMA = "tree long, place long, n long, node string"
PROOF_TYPE = "array<struct<before: string, after: string>>"
_PROOF_ARROW = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def record_digest(*values: Column) -> Column:
    """SHA-256, in hex, of a row's values: each as its length in bytes, ``:`` and the value, or ``-`` if null."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def siblings_digest(proof: str) -> Column:
    """SHA-256, in hex, of all siblings in a proof, from the leaf to the root and left to right."""
    siblings = F.transform(proof, lambda step: F.concat(step["before"], step["after"]))
    return F.sha2(F.array_join(siblings, "").cast("binary"), 256)


def proven_root(leaf: Column, proof: str) -> Column:
    """The root that a leaf has by its proof."""
    return F.aggregate(
        proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]).cast("binary"), 256)
    )


def _levels(nodes: list[str], n: int) -> list[list[str]]:
    """The nodes of a subtree and the levels above, up to the next stored one or the tree's top.

    ``n`` is the number of nodes that the whole tree has on the lowest of these levels.
    """
    levels = [nodes]
    while n > 1 and len(levels) <= STORED_EVERY:
        below = levels[-1]
        levels.append([sha256("".join(below[i : i + RUN]).encode()).hexdigest() for i in range(0, len(below), RUN)])
        n = -(-n // RUN)
    return levels


def _condensed(subtree: pa.Table) -> pa.Table:
    """The node over a subtree."""
    subtree = subtree.sort_by("place")
    tree, place, n = (subtree[c][0].as_py() for c in ("tree", "place", "n"))
    node = _levels(subtree["node"].to_pylist(), n)[-1][0]
    return pa.table({"tree": [tree], "place": [place // SUBTREE], "n": [-(-n // SUBTREE)], "node": [node]})


def _proven(subtree: pa.Table, above: pa.Table) -> pa.Table:
    """The nodes of a subtree with their proofs, given the proof of the node over them."""
    subtree = subtree.sort_by("place")
    levels = _levels(subtree["node"].to_pylist(), subtree["n"][0].as_py())
    steps = [
        [
            {"before": "".join(level[i - i % RUN : i]), "after": "".join(level[i + 1 : i - i % RUN + RUN])}
            for i in range(len(level))
        ]
        for level in levels[:-1]
    ]
    rest = above["proof"][0].as_py()
    proofs = [[level[i // RUN**up] for up, level in enumerate(steps)] + rest for i in range(subtree.num_rows)]
    top = pa.array([above["top"][0].as_py()] * subtree.num_rows, pa.string())
    return subtree.append_column("proof", pa.array(proofs, _PROOF_ARROW)).append_column("top", top)


class _Store:
    """Tables of one manifest in a folder of their own."""

    def __init__(self, docs: DataFrame):
        self.spark, self.folder, self.tables = docs.sparkSession, work_dir(docs.sparkSession, "manifest"), 0

    def written(self, frame: DataFrame) -> DataFrame:
        path = f"{self.folder}/{self.tables}"
        self.tables += 1
        frame.write.parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)

    def numbered(self, rows: DataFrame, *order: str) -> DataFrame:
        """Rows with their number ``place``, from 0 on, in the given order (nulls first)."""
        ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
        # The id holds the partition in its upper 31 bits and the row's number there below.
        placed = self.written(ordered.withColumn("place", F.monotonically_increasing_id()))
        part = F.shiftright("place", 33).alias("part")
        before, shifts = 0, []
        for number, size in sorted(placed.groupBy(part).count().collect()):
            shifts.append((number, before - (number << 33)))
            before += size
        shifts = self.spark.createDataFrame(shifts, "part long, shift long")
        # One row per partition.
        numbers = placed.withColumn("part", part).join(F.broadcast(shifts), "part")
        return numbers.withColumn("place", F.col("place") + F.col("shift")).drop("part", "shift")

    def grown(self, leaves: DataFrame) -> list[DataFrame]:
        """The stored levels over ``leaves``, up to that where every tree has one node."""
        levels = [leaves]
        most = leaves.agg(F.max("n")).first()[0] or 0
        while most > 1:
            subtrees = levels[-1].select("tree", "place", "n", "node").groupBy("tree", F.expr(f"place div {SUBTREE}"))
            levels.append(self.written(subtrees.applyInArrow(_condensed, NODE_SCHEMA)))
            most = -(-most // SUBTREE)
        return levels

    def proven(self, levels: list[DataFrame], above: DataFrame) -> DataFrame:
        """The leaves with their ``proof``, continued by that of their tree's top, and its ``top``."""
        for level in reversed(levels[:-1]):
            schema = StructType([*level.schema, *StructType.fromDDL(f"proof {PROOF_TYPE}, top string")])
            subtrees = level.groupBy("tree", F.expr(f"place div {SUBTREE}"))
            above = above.select("tree", "place", "proof", "top").groupBy("tree", "place")
            above = subtrees.cogroup(above).applyInArrow(_proven, schema)
        return above


def prove_rows(
    docs: DataFrame, leaf: Column, tree: str = "source", order: str = "doc_id", carry: Sequence[str] = ()
) -> DataFrame:
    """Build the manifest of ``docs`` and prove each row.

    ``leaf`` is the digest of a row, such as ``record_digest`` gives.  Rows that agree in the
    column ``tree`` form a tree, in the order of the column ``order``; the trees' tops form
    another, in the order of ``tree``, nulls first.  Every 16 neighbours become one node,
    the SHA-256 of their hex digests, until one is left.

    Returns a row per row of ``docs``: its ``order`` column, ``leaf``, ``subroot`` (its
    tree's top), ``root``, ``proof`` (per level the siblings before and after it, each put
    together) and the columns named in ``carry`` in a struct ``rest``.

    A null in ``tree`` is a value like any other.  Rows with the same order are placed by
    their leaf, so that equal tables have equal roots.  An empty table gives no rows.
    """
    store = _Store(docs)
    rest = F.struct(F.lit(0).alias("_"), *carry).alias("rest")
    rows = docs.select(F.col(tree).alias("key"), F.col(order).alias("id"), leaf.alias("node"), rest)
    rows = store.numbered(rows, "key", "id", "node")
    trees = store.written(rows.groupBy("key").agg(F.min("place").alias("tree"), F.count("*").alias("n")))
    joined = rows.join(trees.withColumnRenamed("key", "of"), F.col("key").eqNullSafe(F.col("of")))
    leaves = store.written(joined.select("tree", (F.col("place") - F.col("tree")).alias("place"), "n", "node", "id", "rest"))
    levels = store.grown(leaves)

    tops = levels[-1].select(F.col("tree").alias("of"), "node")
    tops = store.numbered(tops, "of").withColumns({"tree": F.lit(0).cast("long"), "n": F.lit(trees.count()).cast("long")})
    upper = store.grown(tops)
    root = upper[-1].select("node").first()
    none = F.array().cast(PROOF_TYPE).alias("proof")
    proven = store.proven(upper, upper[-1].select("*", none, F.col("node").alias("top")))
    above = proven.select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("node").alias("top"))
    if len(levels) == 1:
        leaves = leaves.join(above.drop("place"), "tree")
    else:
        leaves = store.proven(levels, store.written(above))
    return leaves.select(
        F.col("id").alias(order),
        F.col("node").alias("leaf"),
        F.col("top").alias("subroot"),
        F.lit(root and root[0]).cast("string").alias("root"),
        "proof",
        *([F.col("rest").dropFields("_").alias("rest")] if carry else []),
    )
