"""Similarity join of documents on their sets of word 5-grams.

Documents link when their sets have a Jaccard similarity of at least 0.8.  A document's
set is summed up as a point: its shingles hashed into groups and counted.  Two sets can
share no more shingles than the sum, over the groups, of the smaller count, so an R-tree
over the points (whose nodes keep the largest count of each group) rules out most pairs;
the rest are compared shingle by shingle.

To spread the work, documents meet where their smallest shingle under one of several
hash functions agrees, which a linked pair misses under all of them with a probability
of at most 0.2 ** ``MEETINGS``.  Each meeting links what it can and needs no second
comparison inside a group that is linked already, so a group of copies costs one
comparison a document.

A passage that many documents share makes large meetings of unlike documents.  Beyond
``MEETING_SIZE`` the first meetings, where no groups are known yet, are split at random.
In later ones everyone outside the largest group is compared with all others present, in
parts, so no link is lost to the size of a meeting: a pair at the threshold that only has
large ones is missed with a probability of at most 0.2 ** (``MEETINGS`` -
``FIRST_MEETINGS``).  The cost is the number of those outside times all present.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.blocks import block_count, flat_text, mixed, pieces, word_hashes
from salesmart.llm.components import components
from salesmart.session import checkpoint_root

WORDS = 5
MEETINGS = 12
FIRST_MEETINGS = 2
# Documents that are compared at once.
MEETING_SIZE = 2000
# Text of the meetings that are held in one go, if every document attends all.
ROOM_BYTES = 4 << 20
GROUPS = 64
FANOUT = 16
# Linked when PERCENT * size of the union <= 100 * size of the intersection.
PERCENT = 80


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one after another, and where each set starts.

    A-Z count as a-z.  A text with fewer words is one shingle; one without words has none.
    """
    lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    hashes, starts, _ = word_hashes(lower, offsets)
    out, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for at, to in pieces(starts, 1 << 18):
        part, bounds = hashes[starts[at] : starts[to]], starts[at : to + 1] - starts[at]
        counts = np.diff(bounds)
        length = np.minimum(counts, words)
        first = np.concatenate([[0], np.cumsum(np.maximum(counts - words + 1, counts > 0))]).astype(np.int64)
        many = np.diff(first)
        doc = np.repeat(np.arange(len(counts)), many)
        place = bounds[:-1][doc] + np.arange(len(doc)) - first[:-1][doc]
        value = length[doc].astype(np.uint64)
        padded = np.append(part, np.zeros(words, np.uint64))
        for ahead in range(words):
            value = value * np.uint64(0xD6E8FEB86659FD93) + np.where(ahead < length[doc], padded[place + ahead], 0)
        value = mixed(value)
        order = np.lexsort((value, doc))
        value, doc = value[order], doc[order]
        new = np.ones(len(value), bool)
        new[1:] = (value[1:] != value[:-1]) | (doc[1:] != doc[:-1])
        out.append(value[new])
        sizes.append(np.bincount(doc[new], minlength=len(counts)))
    return np.concatenate(out), np.cumsum(np.concatenate(sizes))


def _sketches(batches):
    """Size, digest and smallest shingle under each hash function of every text."""
    for batch in batches:
        sets, starts = shingle_sets(*flat_text(pa.chunked_array([batch["text"]])))
        sizes = np.diff(starts)
        held = np.flatnonzero(sizes)
        keys = np.zeros((len(sizes), MEETINGS), np.int64)
        digest = np.zeros((len(sizes), 2), np.uint64)
        if len(held):
            first = starts[:-1][held]
            for which in range(MEETINGS):
                turned = mixed(sets ^ mixed(np.array([which + 1], np.uint64)))
                keys[held, which] = np.minimum.reduceat(turned, first).view(np.int64)
                if which < 2:
                    digest[held, which] = np.add.reduceat(turned, first)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(sizes, pa.int64()),
                "digest": pa.array([row.tobytes() for row in digest], pa.binary()),
                "keys": pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), MEETINGS).cast(pa.list_(pa.int64())),
            }
        )


class _Tree:
    """R-tree over count vectors; nodes keep the largest counts and the smallest size below them."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.argsort(sizes, kind="stable")
        self.levels = [(points[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > FANOUT:
            below, least = self.levels[-1]
            first = np.arange(0, len(below), FANOUT)
            self.levels.append((np.maximum.reduceat(below, first), np.minimum.reduceat(least, first)))

    def near(self, point: np.ndarray, size: int) -> np.ndarray:
        """Entries whose set may be similar to one with these counts and this size, likeliest first."""
        nodes = np.arange(len(self.levels[-1][0]))
        for points, sizes in reversed(self.levels):
            nodes = nodes[nodes < len(points)]
            bound = np.minimum(points[nodes], point).sum(axis=1, dtype=np.int64)
            # |A n B| >= p |A u B| means |A n B| >= p / (1 + p) (|A| + |B|).
            good = bound * (100 + PERCENT) >= PERCENT * (sizes[nodes] + size)
            nodes, bound = nodes[good], bound[good]
            if points is not self.levels[0][0]:
                nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        return self.order[nodes[np.argsort(-bound, kind="stable")]]


def linked(sets: list[np.ndarray], known: np.ndarray) -> np.ndarray:
    """The group of each set after linking all similar ones; ``known`` has the groups so far."""
    sizes = np.array([len(s) for s in sets], np.int64)
    points = np.stack([np.bincount((s % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS) for s in sets])
    tree, group = _Tree(points, sizes), np.unique(known, return_inverse=True)[1]
    for at in range(len(sets)):
        for other in tree.near(points[at], int(sizes[at])).tolist():
            if group[other] != group[at]:
                both = len(np.intersect1d(sets[at], sets[other], assume_unique=True))
                if 100 * both >= PERCENT * (sizes[at] + sizes[other] - both):
                    group[group == group[other]] = group[at]
    return group


def _meet(table: pa.Table) -> pa.Table:
    """Links found in many meetings, each document to the smallest of its group.

    Each text is summed up once, however many of the meetings it attends.
    """
    ids, known = table["doc_id"].to_numpy(), table["component"].to_numpy()
    texts = table["text"].combine_chunks().dictionary_encode()
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    values, starts = shingle_sets(*flat_text(pa.chunked_array([texts.dictionary])))
    sets, of_row = [values[a:b] for a, b in zip(starts[:-1], starts[1:])], texts.indices.to_numpy()
    seat = [table[column].to_numpy() for column in ("part", "key", "turn")]
    order = np.lexsort((ids, *seat))
    new = np.zeros(len(ids), bool)
    new[:1] = True
    for column in seat:
        new[1:] |= column[order][1:] != column[order][:-1]
    limits = np.append(np.flatnonzero(new), len(ids)).tolist()
    links = []
    for rows in (order[a:b] for a, b in zip(limits[:-1], limits[1:])):
        group = linked([sets[at] for at in of_row[rows].tolist()], known[rows])
        # The rows of a meeting ascend by id, so a group's first row has its smallest.
        _, first, member = np.unique(group, return_index=True, return_inverse=True)
        least = ids[rows][first][member]
        apart = least != ids[rows]
        links.append((ids[rows][apart], least[apart]))
    a, b = (np.concatenate(side) for side in zip(*links))
    return pa.table({"a": a, "b": b})


def _tables(place: Column) -> Column:
    """Where a document sits, so that everyone outside the main group meets all others.

    Tables form a grid: a column for each share of those present, a row for each share of
    those outside the main group.  A meeting of up to ``MEETING_SIZE`` has one table.
    """
    small = F.col("present") <= MEETING_SIZE
    half = MEETING_SIZE // 2
    columns = F.when(small, 1).otherwise(F.ceil(F.col("present") / half))
    rows = F.when(small, 1).otherwise(F.ceil((F.col("present") - F.col("most")) / half))
    down = F.transform(F.sequence(F.lit(0), rows - 1), lambda row: row * columns + F.pmod(place, columns))
    across = F.transform(F.sequence(F.lit(0), columns - 1), lambda column: F.pmod(place, rows) * columns + column)
    outside = F.col("component") != F.col("main")
    return F.when(outside, F.array_union(down, across)).otherwise(down)


def _links(texts: DataFrame, places: DataFrame, labels: DataFrame | None, which: range) -> DataFrame:
    """Edges from the meetings of some hash functions where several groups are present."""
    if labels is None:
        places = places.withColumn("component", F.col("doc_id"))
    else:
        labels = labels.withColumnRenamed("id", "doc_id")
        places = places.join(labels, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    chosen = F.slice("keys", which.start + 1, len(which))
    seats = places.select("doc_id", "component", F.posexplode(chosen).alias("turn", "key"))
    held = (
        seats.groupBy("turn", "key", "component")
        .count()
        .groupBy("turn", "key")
        .agg(F.sum("count").alias("present"), F.max("count").alias("most"), F.max_by("component", "count").alias("main"))
        .where("present > most")
    )
    place = F.xxhash64("doc_id", "turn")
    if labels is None:
        part = F.pmod(place, F.ceil(F.col("present") / MEETING_SIZE))
    else:
        part = F.explode(_tables(place))
    seats = seats.join(held, ["turn", "key"]).select("doc_id", "component", "turn", "key", part.alias("part"))
    # Most meetings are small; many are held in one go.
    rooms = block_count(texts, block_bytes=ROOM_BYTES) * len(which)
    room = F.pmod(F.xxhash64("turn", "key", "part"), F.lit(rooms)).alias("room")
    met = seats.withColumn("room", room).join(texts, "doc_id")
    return met.groupBy("room").applyInArrow(_meet, "a long, b long")


def similar_documents(docs: DataFrame) -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of at least 0.8.

    Returns a row per row of ``docs`` (doc_id, text): ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest doc_id reachable by links, itself included.

    Null, empty and blank texts have no shingles and link with nothing.  Rows that share
    a doc_id are one document for the links; rows without a doc_id have no component.
    An empty table gives an empty result; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = docs.mapInArrow(_sketches, "doc_id long, n_shingles long, digest binary, keys array<long>").checkpoint()
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    firsts = filled.groupBy("digest").agg(F.min_by(F.struct("doc_id", "keys"), "doc_id").alias("first"))
    twins = filled.join(firsts, "digest").select(F.col("doc_id").alias("a"), F.col("first.doc_id").alias("b"))
    places = firsts.select("first.*")
    # Texts that meet no other under any hash function are left out before texts move.
    crowd = places.select("doc_id", F.posexplode("keys").alias("turn", "key"))
    met = crowd.join(crowd.groupBy("turn", "key").count().where("count > 1"), ["turn", "key"])
    places = places.join(met.select("doc_id").distinct(), "doc_id", "left_semi").checkpoint()
    texts = docs.join(places.select("doc_id"), "doc_id", "left_semi").distinct().checkpoint()
    edges = _links(texts, places, None, range(FIRST_MEETINGS)).checkpoint()
    more = _links(texts, places, components(edges), range(FIRST_MEETINGS, MEETINGS))
    found = components(edges.union(more).union(twins.where("a != b")))
    return sketches.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
