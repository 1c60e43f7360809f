"""Writing a tokenized corpus in training order.

Token ids are packed into sequences of one length, and a keyed permutation
gives every sequence a slot in the training order.  The permutation is a Feistel
network over the next power of four; a slot beyond the last sequence is permuted
again until it falls inside, so every slot is used exactly once and none has to
be stored.  Slots are then range partitioned and written as shards of fixed
stride, in which sequence number s lies at a place that follows from s alone: a
reader streams them in order and resumes anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from abode.llm.byte_tokens import encoder, rank_file, token_ids
from abode.llm.hashing import mix
from abode.session import materialize, work_dir

LENGTH = 2048
PER_SHARD = 512
ROUNDS = 6


def permute(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """Slots of sequences ``index`` under the permutation of 0 to ``n`` - 1 that
    ``key`` selects."""
    half = np.uint64(max(1, (max(1, n - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(ROUNDS, dtype=np.uint64) + np.uint64(key * ROUNDS + 1))
    slots, inside = index.astype(np.uint64), np.zeros(len(index), bool)
    while not inside.all():
        x = slots[~inside]
        left, right = x >> half, x & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        slots[~inside] = left << half | right
        inside = slots < n
    return slots.astype(np.int64)


def pack_sequences(docs: DataFrame, ranks: bytes, length: int) -> DataFrame:
    """Sequences of ``length`` token ids: ``part`` and ``number`` (the task that
    packed it and its place there), ``first_key`` (of the document it begins
    in), ``n_tokens`` and ``tokens`` (packed ids).

    Documents follow one another, each closed by the first id after the
    vocabulary; only the last sequence of a task is filled up with it."""
    kind = docs.schema["key"].dataType.simpleString()

    def run(batches):
        tool = encoder(ranks)
        end = tool.max_token_value + 1
        part, number, held, starts, size = TaskContext.get().partitionId(), 0, [], [], 0

        def cut(last: bool):
            nonlocal number, held, starts, size
            ids = np.concatenate(held)
            full = -(-len(ids) // length) if last else len(ids) // length
            rows = np.append(ids, np.full(max(0, full * length - len(ids)), end, np.uint32))
            rows = rows[:full * length].astype(f"<u{id_bytes(tool)}").reshape(full, length)
            places = np.array([at for at, _ in starts])
            first = np.searchsorted(places, np.arange(full) * length, side="right") - 1
            out = pa.RecordBatch.from_arrays(
                [pa.array([part] * full, pa.int32()), pa.array(range(number, number + full), pa.int64()),
                 pa.array([starts[i][1] for i in first], key_type),
                 pa.array(np.minimum(length, len(ids) - np.arange(full) * length), pa.int32()),
                 pa.array([r.tobytes() for r in rows], pa.binary())],
                ["part", "number", "first_key", "n_tokens", "tokens"])
            # What is left begins in the last document that reaches into it.
            rest = ids[full * length:]
            begun = np.searchsorted(places, full * length, side="right") - 1
            starts = [(max(0, at - full * length), key) for at, key in starts[begun:]]
            number, held, size = number + full, [rest], len(rest)
            return out

        for batch in batches:
            key_type = batch.column("key").type
            for key, text in zip(batch.column("key"), batch.column("text")):
                starts.append((size, key.as_py()))
                held += [token_ids(tool, text.as_py() or ""), np.array([end], np.uint32)]
                size += len(held[-2]) + 1
                if size >= 512 * length:
                    yield cut(False)
        if size:
            yield cut(True)

    return docs.mapInArrow(run, f"part int, number long, first_key {kind}, n_tokens int, tokens binary")


def id_bytes(tool: tiktoken.Encoding) -> int:
    """Bytes that each id takes in a shard."""
    return 2 if tool.max_token_value + 1 < 1 << 16 else 4


def write_in_training_order(docs: DataFrame, ranks: bytes, path: str, key: str = "doc_id", text: str = "text",
                            length: int = LENGTH, per_shard: int = PER_SHARD, seed: int = 1) -> DataFrame:
    """Tokenize, permute and write the corpus to ``path``; returns one row per
    sequence: ``slot``, ``shard``, ``byte_offset`` in it, ``n_tokens`` (the rest
    is filling) and ``first_key``, the document it begins in.

    ``ranks`` is a vocabulary as :func:`rank_file` reads it.
    ``path`` gets a Parquet table with one row per shard and its ids in
    ``tokens``, 2 bytes each for vocabularies of up to 65,536 tokens, else 4;
    read it with :func:`read_sequences`.  Null and empty texts add only the
    closing token, and repeated rows are written as often as they occur.  Other
    columns are ignored.  An empty table gives an empty result and no shards.
    """
    packed = materialize(pack_sequences(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), ranks, length))
    parts = packed.groupBy("part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")  # one row per task
    n = packed.count()

    @F.pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(permute(index.to_numpy(), n, seed))

    # One short row per packing task: small enough to send to every task.
    placed = (packed.join(F.broadcast(parts.withColumn("before", before).drop("n")), "part")
              .withColumn("slot", slot(F.col("before") + F.col("number")))
              .withColumn("shard", F.floor(F.col("slot") / per_shard)))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first, rows = None, 0, []

        def whole():
            return pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int64()), "first_slot": pa.array([first], pa.int64()),
                "n_sequences": pa.array([len(rows)], pa.int32()), "tokens": pa.array([b"".join(rows)], pa.binary())})

        for batch in batches:
            for s, at, tokens in zip(*(batch.column(c) for c in ("shard", "slot", "tokens"))):
                if s.as_py() != shard:
                    if rows:
                        yield whole()
                    shard, first, rows = s.as_py(), at.as_py(), []
                rows.append(tokens.as_py())
        if rows:
            yield whole()

    (placed.select("shard", "slot", "tokens").repartitionByRange("shard").sortWithinPartitions("slot")
     .mapInArrow(join, "shard long, first_slot long, n_sequences int, tokens binary")
     .write.option("compression", "zstd").parquet(path))
    stride = length * id_bytes(encoder(ranks))
    return placed.select("slot", "shard", (F.col("slot") % per_shard * stride).alias("byte_offset"), "n_tokens",
                         F.col("first_key").alias(f"first_{key}"))


def read_sequences(spark: SparkSession, path: str, first: int = 0, count: int | None = None) -> DataFrame:
    """Sequences ``first`` to ``first + count - 1`` of a written corpus as
    ``slot`` and ``tokens``.  Only the shards that hold them are read."""
    shards = spark.read.parquet(path).where(F.col("first_slot") + F.col("n_sequences") > first)
    if count is not None:
        shards = shards.where(F.col("first_slot") < first + count)
    stride = (F.octet_length("tokens") / F.col("n_sequences")).cast("int")
    rows = shards.select("first_slot", "tokens", stride.alias("stride"), F.explode(F.sequence(
        F.lit(0), F.col("n_sequences") - 1)).alias("i"))
    rows = rows.select((F.col("first_slot") + F.col("i")).alias("slot"),
                       F.substring("tokens", F.col("i") * F.col("stride") + 1, F.col("stride")).alias("tokens"))
    return rows.where(F.col("slot") >= first) if count is None else rows.where(F.col("slot").between(first, first + count - 1))


def training_sequences(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Write all documents in training order below the shared checkpoint folder
    and list where each sequence lies."""
    return write_in_training_order(spark.read.parquet(f"{root}/documents.parquet"), rank_file(vocabulary),
                                   work_dir(spark, "training-order"))
