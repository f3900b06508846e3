"""Near-duplicate embeddings through spherical-cap filters.

A filter is a direction; a vector belongs to every filter it points towards closely
enough.  The directions form a product code: each half of a direction comes from its own
small random code book, so a vector finds all its filters by combining its scores with
the two books, without looking at every direction.  Similar vectors share filters, where
their cosine is checked in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import components
from salesmart.session import checkpoint_root

COSINE = 0.93
# Directions in each half's code book, and how far out (in standard deviations of a
# random direction) a vector must lie to belong to a filter.
BOOK = 128
REACH = 2.8
LEAST_DIMENSIONS = 64
# Vectors of one filter that are compared at once; larger filters are compared in parts.
PART = 2048


def _books(dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """A random rotation and the two code books, the same for the same dimensions."""
    random = np.random.default_rng(dimensions)
    rotation = np.linalg.qr(random.standard_normal((dimensions, dimensions)))[0]
    books = random.standard_normal((2, BOOK, dimensions // 2))
    return rotation, books / np.linalg.norm(books, axis=2, keepdims=True)


def decode(vectors: np.ndarray) -> list[np.ndarray]:
    """The filters of each unit vector, in order."""
    dimensions = max(LEAST_DIMENSIONS, vectors.shape[1] + vectors.shape[1] % 2)
    rotation, (left, right) = _books(dimensions)
    turned = vectors @ rotation[: vectors.shape[1]]
    first, second = turned[:, : dimensions // 2] @ left.T, turned[:, dimensions // 2 :] @ right.T
    least = REACH / np.sqrt(dimensions) * np.sqrt(2)
    found = []
    for a, b in zip(first, second):
        likely = np.flatnonzero(a >= least - b.max())
        x, y = np.nonzero(a[likely, None] + b >= least)
        # Vectors of different lengths have different filters.
        found.append((vectors.shape[1] * BOOK + likely[x]) * BOOK + y)
    return found


def _filtered(batches):
    for batch in batches:
        ids, vectors, filters = batch["vec_id"], batch["unit"].to_pylist(), []
        by_size: dict[int, list[int]] = {}
        for at, vector in enumerate(vectors):
            by_size.setdefault(len(vector), []).append(at)
        out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(vectors)
        for places in by_size.values():
            for at, filters in zip(places, decode(np.array([vectors[p] for p in places]))):
                out[at] = filters
        yield pa.record_batch({"vec_id": ids, "filters": pa.array(out, pa.list_(pa.int64()))})


def _groups(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """The smallest place reachable from each of ``count`` places over the links (a, b)."""
    label = np.arange(count)
    while True:
        before = label.copy()
        np.minimum.at(label, a, before[b])
        np.minimum.at(label, b, before[a])
        label = label[label]
        if (label == before).all():
            return label


def _compared(table: pa.Table) -> pa.Table:
    """Links of each vector inside one filter (or two parts of it), each pair in its first filter only."""
    table = table.take(pa.array(np.argsort(table["vec_id"].to_numpy(), kind="stable")))
    unit = np.stack([np.array(v) for v in table["unit"].to_pylist()])
    weight, part = table["copies"].to_numpy(), table["part"].to_numpy()
    current, low, high = (table[c][0].as_py() for c in ("filter", "low", "high"))
    earlier = [np.array([f for f in of if f < current], np.int64) for of in table["filters"].to_pylist()]
    owner = np.repeat(np.arange(len(earlier)), [len(x) for x in earlier])
    values, code, count = np.unique(np.concatenate(earlier), return_inverse=True, return_counts=True)
    column = np.cumsum(count > 1) - 1
    shared = count[code] > 1
    held = np.zeros((len(earlier), int((count > 1).sum())), np.float32)
    held[owner[shared], column[code[shared]]] = 1
    links, a, b = np.zeros(len(unit), np.int64), [], []
    for at in range(0, len(unit), 512):
        close = unit[at : at + 512] @ unit.T >= COSINE
        close &= np.arange(at, at + len(close))[:, None] < np.arange(len(unit))
        if low != high:
            close &= part[at : at + 512, None] != part
        x, y = np.nonzero(close)
        a.append(x + at)
        b.append(y)
        x, y = np.nonzero(close & (held[at : at + 512] @ held.T == 0))
        np.add.at(links, x + at, weight[y])
        np.add.at(links, y, weight[x + at])
    ids = table["vec_id"].to_numpy()
    least = ids[_groups(np.concatenate(a), np.concatenate(b), len(ids))]
    found = (links > 0) | (least != ids)
    return pa.table({"a": ids[found], "b": least[found], "links": links[found]})


def near_vectors(vectors: DataFrame) -> DataFrame:
    """Link vectors of the same label with a cosine of at least 0.93.

    ``vectors`` has vec_id, embedding (array of numbers) and label; other columns are
    ignored.  Returns a row per row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest vec_id reachable by links, itself included)
    and ``kept`` (whether it is that smallest one).

    Vectors without a label, null or zero vectors, and vectors with a null, infinite or
    undefined component link with nothing, and so do vectors of different lengths.
    Equal vectors are compared once.  An empty table gives an empty result.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    square = F.aggregate("embedding", F.lit(0.0), lambda sum, x: sum + x * x)
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    # Scaled first, so that squares neither overflow nor vanish.
    most = F.array_max(F.transform("embedding", F.abs))
    scaled = rows.where(fine & (most > 0)).withColumn("embedding", F.transform("embedding", lambda x: x / most))
    unit = F.transform("embedding", lambda x: x / F.sqrt(square))
    usable = scaled.where("label is not null and vec_id is not null").select("vec_id", "label", unit.alias("unit"))
    usable = usable.checkpoint()
    classes = usable.groupBy("label", "unit").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    classes = classes.checkpoint()
    twins = usable.join(classes, ["label", "unit"]).select("vec_id", "first", "copies")
    single = classes.withColumnRenamed("first", "vec_id")
    filters = single.select("vec_id", "unit").mapInArrow(_filtered, "vec_id long, filters array<long>")
    seats = single.join(filters, "vec_id").withColumn("filter", F.explode("filters"))
    sizes = seats.groupBy("label", "filter").count().where("count > 1")
    parts = F.ceil(F.col("count") / PART).cast("int")
    seats = seats.join(sizes, ["label", "filter"]).withColumn("part", F.pmod(F.xxhash64("vec_id"), parts).cast("int"))
    other = F.explode(F.sequence(F.lit(0), parts - 1)).alias("other")
    seats = seats.select("*", other).withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
    columns = ["label", "filter", "low", "high", "part", "vec_id", "copies", "unit", "filters"]
    keys = ["label", "filter", "low", "high"]
    found = seats.select(*columns).groupBy(*keys).applyInArrow(_compared, "a long, b long, links long").checkpoint()
    links = found.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "first")
    edges = found.select("a", "b").union(twins.select("vec_id", "first")).where("a != b")
    counted = twins.join(links, "first", "left").groupBy("vec_id").agg(
        F.max(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    groups = components(edges).withColumnRenamed("id", "vec_id")
    result = vectors.select("vec_id").join(counted, "vec_id", "left").join(groups, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return result.select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.cast("long").alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
