"""Approximate nearest neighbours with a navigable small-world graph per shard.

Vectors are dealt into shards.  Each shard gets a hierarchical graph, stored as
flat neighbour arrays: every node is on the lowest level, and each higher level
holds a random fraction of the one below.  A query walks greedily down the
levels, explores the lowest one best-first, and the shards' results are merged.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from abode.llm.vectors import ask, nearest, numbered, shards
from abode.session import materialize

SHARD = 4096
# Neighbours chosen per node, candidates they are chosen from, and nodes that a
# search keeps in view.
LINKS = 16
CANDIDATES = 48
BREADTH = 96


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(-1)[..., :, None] + (b * b).sum(-1)[..., None, :] - 2 * a @ np.swapaxes(b, -1, -2), 0)


def link_level(x: np.ndarray) -> np.ndarray:
    """Neighbour array of one level, ``2 * LINKS`` wide and filled up with -1.

    Of its nearest candidates a node links to those that are nearer to itself
    than to any neighbour already chosen, which keeps links into every
    direction.  Links work both ways as far as there is room.
    """
    n, wide = len(x), min(CANDIDATES, len(x) - 1)
    out = np.full((n, 2 * LINKS), -1, np.int32)
    if not wide:
        return out
    sources, targets, lengths = [], [], []
    for start in range(0, n, 256):
        part = np.arange(start, min(n, start + 256))
        d = _squares(x[part], x)
        d[np.arange(len(part)), part] = np.inf
        near = np.argpartition(d, wide - 1, axis=1)[:, :wide]
        near = np.take_along_axis(near, np.take_along_axis(d, near, 1).argsort(axis=1), 1)
        own, between = np.take_along_axis(d, near, 1), _squares(x[near], x[near])
        chosen = np.zeros(near.shape, bool)
        for c in range(wide):
            blocked = (chosen & (between[:, c] < own[:, c, None])).any(axis=1)
            chosen[:, c] = ~blocked & (chosen.sum(axis=1) < LINKS)
        rows, columns = chosen.nonzero()
        sources.append(part[rows])
        targets.append(near[rows, columns])
        lengths.append(own[rows, columns])
    a, b, d = map(np.concatenate, (sources, targets, lengths))
    a, b, d = np.concatenate([a, b]), np.concatenate([b, a]), np.concatenate([d, d])
    a, b, d = (v[np.unique(a * n + b, return_index=True)[1]] for v in (a, b, d))
    order = np.lexsort((d, a))
    a, b = a[order], b[order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    room = place < 2 * LINKS
    out[a[room], place[room]] = b[room]
    return out


def build_graph(x: np.ndarray) -> list[np.ndarray]:
    """Neighbour arrays of all levels, lowest first.  The rows are in random
    order already, so each level is simply the first part of the one below."""
    sizes = [len(x)]
    while sizes[-1] > 2 * LINKS:
        sizes.append(sizes[-1] // LINKS)
    return [link_level(x[:n]) for n in sizes]


def search_graph(x: np.ndarray, levels: list[np.ndarray], query: np.ndarray, breadth: int = BREADTH) -> np.ndarray:
    """Rows found near a query, up to ``breadth`` of them."""
    def distances(rows):
        return ((x[rows] - query) ** 2).sum(axis=1)

    at, best = 0, distances([0])[0]
    for links in reversed(levels[1:]):
        while True:
            near = links[at]
            near = near[near >= 0]
            if not len(near) or (d := distances(near)).min() >= best:
                break
            at, best = near[d.argmin()], d.min()
    seen = np.zeros(len(x), bool)
    seen[at] = True
    ahead, kept = [(best, at)], [(-best, at)]
    while ahead:
        d, at = heapq.heappop(ahead)
        if len(kept) >= breadth and d > -kept[0][0]:
            break
        near = levels[0][at]
        near = near[near >= 0]
        near = near[~seen[near]]
        seen[near] = True
        for d, row in zip(distances(near).tolist(), near.tolist()):
            if len(kept) < breadth:
                heapq.heappush(kept, (-d, row))
            elif d < -kept[0][0]:
                heapq.heapreplace(kept, (-d, row))
            else:
                continue
            heapq.heappush(ahead, (d, row))
    return np.array([row for _, row in kept])


def build_index(rows: DataFrame, k: int) -> DataFrame:
    """One row per shard: vectors, their keys, and the graph's level sizes and
    neighbour arrays, each as one flat list."""
    def build(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                held = batch.column("held")[i].values
                # Values arrive sorted; a fixed shuffle makes levels random.
                order = pa.array(np.random.default_rng(0).permutation(len(held)))
                held = held.take(order)
                n = len(held)
                x = held.field("value").flatten().to_numpy(zero_copy_only=False)
                levels = build_graph(x.reshape(n, -1).astype(np.float32))
                columns = [x.astype(np.float64), held.field("keys").to_pylist(), [len(v) for v in levels],
                           np.concatenate(levels).ravel()]
                types = [pa.float64(), pa.list_(pa.int64()), pa.int32(), pa.int32()]
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(i, 1) for c in batch.columns[:2]),
                     *(pa.array([v], pa.list_(t)) for v, t in zip(columns, types))],
                    ["width", "shard", "x", "keys", "levels", "links"])

    return materialize(shards(rows, k, SHARD).mapInArrow(
        build, "width int, shard int, x array<double>, keys array<array<long>>, levels array<int>, links array<int>"))


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 10, key: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """For each row that ``queries`` selects, the ``k`` nearest other rows
    found: ``query_id``, ``rank`` (from 1), ``key`` and ``score``, the exact
    Euclidean distance, ties to the smaller key.

    Vectors that are null, zero or hold null or non-finite components take no
    part, nor do rows without a key; repeated keys count as one row.  Vectors
    are compared with vectors of the same length only.  Equal vectors share a
    node, so copies don't crowd the graph.  With fewer than ``k`` candidates all
    are returned; an empty table gives an empty result.
    """
    rows = numbered(vectors, queries, key, vector, F.col(vector))
    work = ask(rows, build_index(rows, k))

    def search(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                asked, x, keys, sizes, links = (batch.column(c)[i] for c in ("asked", "x", "keys", "levels", "links"))
                keys, sizes = keys.as_py(), sizes.as_py()
                exact = x.values.to_numpy().reshape(len(keys), -1)
                x = exact.astype(np.float32)
                levels = np.split(links.values.to_numpy().reshape(-1, 2 * LINKS), np.cumsum(sizes)[:-1])
                ids, others, scores = [], [], []
                for question in asked.as_py():
                    own, q = question["key"], np.array(question["value"], np.float64)
                    near = search_graph(x, levels, q.astype(np.float32), max(BREADTH, 4 * k))
                    d = np.sqrt(((exact[near] - q) ** 2).sum(axis=1)).tolist()
                    for score, other in sorted((s, j) for s, r in zip(d, near) for j in keys[r] if j != own)[:k]:
                        ids.append(own)
                        others.append(other)
                        scores.append(score)
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(others, pa.int64()),
                                                  pa.array(scores, pa.float64())], ["query_id", "key", "score"])

    found = (work.select("asked", "x", "keys", "levels", "links")
             .mapInArrow(search, "query_id long, key long, score double"))
    return nearest(found, k, "score").select("query_id", "rank", F.col("key").alias(key), "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours found for every hundredth embedding."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_vectors(vectors, F.col("vec_id") % 100 == 0)
