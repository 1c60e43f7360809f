"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

Codes are cut into 16-bit segments with one lookup table each.  A query probes
the segment values within a radius of its own and grows the radius one segment
at a time.  After segment j has been probed at radius r, every code that differs
in at most ``segments * r + j`` bits has been met, so the search ends, provably
complete, once the k-th distance found is no larger.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from abode.llm.vectors import ask, nearest, numbered, shards
from abode.session import materialize

SEGMENT = 16
# Distinct codes that one set of lookup tables holds.
SHARD = 1 << 17
_MASKS = [np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT), r)], np.int64)
          for r in range(SEGMENT + 1)]


def sign_code(vector: Column) -> Column:
    """One bit per component, set where it is positive, in 16-bit segments."""
    def segment(start):
        part = F.slice(vector, start, SEGMENT)
        return F.aggregate(part, F.lit(0), lambda code, x: code * 2 + (x > 0).cast("int"))

    return F.transform(F.sequence(F.lit(1), F.size(vector), F.lit(SEGMENT)), segment)


class CodeIndex:
    """Lookup tables of one shard: codes in the order of each segment's value."""

    def __init__(self, codes: np.ndarray, weights: np.ndarray):
        self.codes, self.weights = codes, weights
        self.order = [np.argsort(column, kind="stable") for column in codes.T]
        self.starts = [np.searchsorted(column[order], np.arange((1 << SEGMENT) + 1))
                       for column, order in zip(codes.T, self.order)]

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """All codes that can be among the nearest ``k`` vectors, where a code
        stands for as many vectors as its weight, and their distances."""
        segments = len(query)
        met = np.zeros(len(self.codes), bool)
        counts = np.zeros(segments * SEGMENT + 1, np.int64)
        rows, distances = [], []
        for radius, masks in enumerate(_MASKS):
            for j in range(segments):
                values = query[j] ^ masks
                low, high = self.starts[j][values], self.starts[j][values + 1]
                sizes = high - low
                at = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                new = self.order[j][at]
                new = new[~met[new]]
                met[new] = True
                rows.append(new)
                distances.append(np.bitwise_count(self.codes[new] ^ query).sum(axis=1, dtype=np.int64))
                np.add.at(counts, distances[-1], self.weights[new])
                if counts[:segments * radius + j + 1].sum() >= k:
                    break
            else:
                continue
            break
        rows, distances = np.concatenate(rows), np.concatenate(distances)
        close = distances <= np.searchsorted(np.cumsum(counts), k)
        return rows[close], distances[close]


def nearest_codes(vectors: DataFrame, queries: Column, k: int = 10, key: str = "vec_id",
                  vector: str = "embedding") -> DataFrame:
    """For each row that ``queries`` selects, its ``k`` nearest other rows by
    Hamming distance between sign codes: ``query_id``, ``rank`` (from 1),
    ``key`` and ``distance``, ties to the smaller key.

    Vectors that are null, zero or hold null or non-finite components take no
    part, nor do rows without a key; repeated keys count as one row.  Vectors
    are compared with vectors of the same length only.  With fewer than ``k``
    candidates all are returned; an empty table gives an empty result.
    """
    rows = numbered(vectors, queries, key, vector, sign_code(F.col(vector)))
    work = ask(rows, materialize(shards(rows, k, SHARD)))

    def search(batches):
        for batch in batches:
            for asked, held in zip(batch.column("asked"), batch.column("held")):
                held = held.values
                codes, keys = held.field("value"), held.field("keys").to_pylist()
                codes = codes.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(keys), -1)
                index = CodeIndex(codes, np.array([len(x) for x in keys]))
                out = []
                for question in asked.as_py():
                    own = question["key"]
                    near = index.search(np.array(question["value"], np.int64), k + 1)
                    found = sorted((int(d), i) for r, d in zip(*near) for i in keys[r] if i != own)
                    out += [(own, i, d) for d, i in found[:k]]
                columns = np.array(out, np.int64).reshape(-1, 3).T
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "key", "distance"])

    found = work.select("asked", "held").mapInArrow(search, "query_id long, key long, distance long")
    return nearest(found, k, "distance").select("query_id", "rank", F.col("key").alias(key), "distance")


def embedding_code_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest sign codes of every twentieth embedding."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_codes(vectors, F.col("vec_id") % 20 == 0)
