"""Draw documents that look like a target collection, by importance resampling.

Every text is reduced to its words and pairs of adjacent words, counted in a
fixed number of hashed buckets.  A bucket's gain is the logarithm of how much
more often the target uses it than the corpus does, and a document weighs the
mean gain of its features.  Adding random noise of the right shape to the
weights and keeping the highest sums draws documents in proportion to their
weights, without replacement.

Texts are read twice, once to count the buckets and once to weigh the
documents; only bucket counts and one short row per document are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from abode.session import materialize

BUCKETS = 10_000
# Words are runs of ASCII letters and digits and of any other characters
# beyond ASCII; everything else separates them.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SLICE = 500


class Spellings:
    """Distinct words as one stretch of bytes, for CRC sums of many at once."""

    # What each value of a byte does to a CRC-32, found by feeding it alone.
    STEPS = np.array([crc32(bytes([b])) ^ crc32(b"\0") for b in range(256)], np.uint32)
    LONG = 64

    def __init__(self, words: pa.Array):
        self.words = words.cast(pa.large_binary())
        self.starts = np.frombuffer(self.words.buffers()[1], np.int64)[self.words.offset:][:len(words) + 1]
        self.bytes = np.frombuffer(self.words.buffers()[2] or b"", np.uint8)
        self.lengths = np.diff(self.starts)

    def crc(self, which: np.ndarray, before: np.ndarray) -> np.ndarray:
        """CRC-32 of some words, each written after text whose sum is given."""
        sums = ~before.astype(np.uint32)
        order = np.argsort(-np.minimum(self.lengths[which], self.LONG + 1), kind="stable")
        lengths, starts, state = self.lengths[which][order], self.starts[:-1][which][order], sums[order]
        long = int(np.searchsorted(-lengths.clip(max=self.LONG + 1), -self.LONG, "left"))
        for i in range(long):
            word = self.words[int(which[order[i]])].as_py()
            state[i] = ~np.uint32(crc32(word, int(~state[i])))
        ends = np.searchsorted(-lengths[long:], -np.arange(self.LONG), "left") + long
        for at, end in enumerate(ends):
            if end == long:
                break
            part = state[long:end]
            state[long:end] = self.STEPS[(part ^ self.bytes[starts[long:end] + at]) & 0xFF] ^ (part >> 8)
        out = np.empty_like(state)
        out[order] = ~state
        return out


def bucketed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, and for every word and pair of adjacent words the
    text it stands in and its bucket.  Nulls have no words."""
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), BETWEEN_WORDS)
    words, owner = pc.list_flatten(lists), pc.list_parent_indices(lists)
    real = pc.greater(pc.binary_length(words), 0)
    coded, owner = words.filter(real).dictionary_encode(), owner.filter(real).to_numpy()
    place, spelled = coded.indices.to_numpy().astype(np.int64), Spellings(coded.dictionary)
    n = len(coded.dictionary)
    sums = spelled.crc(np.arange(n), np.zeros(n, np.uint32))

    # A pair is two neighbouring dictionary places within one text.
    inside = owner[1:] == owner[:-1]
    pairs, which = np.unique(place[:-1][inside] * n + place[1:][inside], return_inverse=True)
    first, second = np.divmod(pairs, max(n, 1))
    state = ~sums
    spaced = ~(Spellings.STEPS[(state ^ ord(" ")) & 0xFF] ^ (state >> 8))
    pair_sums = spelled.crc(second, spaced[first])

    buckets = np.concatenate([sums.take(place), pair_sums.take(which)]).astype(np.int64) % BUCKETS
    return np.bincount(owner, minlength=len(texts)), np.concatenate([owner, owner[1:][inside]]), buckets


def bucket_counts(texts: DataFrame, text: str = "text") -> DataFrame:
    """``(bucket, n)``: how often the features of all texts fall in each bucket.
    Each task sends its sums, at most one row per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                n += np.bincount(bucketed_features(batch.column(0).slice(start, SLICE))[2], minlength=BUCKETS)
        seen = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(n[seen])], ["bucket", "n"])

    return texts.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """Gain of each bucket in thousandths, rounded down, with one added to
    every count.  The table has BUCKETS rows, whatever the size of the corpus."""
    spark = docs.sparkSession
    counts = (spark.range(BUCKETS).withColumnRenamed("id", "bucket")
              .join(bucket_counts(docs).withColumnRenamed("n", "s"), "bucket", "left")
              .join(bucket_counts(target).withColumnRenamed("n", "t"), "bucket", "left").fillna(0))
    rows = materialize(counts)
    totals = rows.agg((F.sum("s") + BUCKETS).cast("double").alias("all_s"), (F.sum("t") + BUCKETS).cast("double").alias("all_t"))
    ratio = (F.col("t") + 1.0) * F.col("all_s") / ((F.col("s") + 1.0) * F.col("all_t"))
    gains = rows.crossJoin(F.broadcast(totals)).select("bucket", F.floor(1000 * F.log(ratio)).alias("gain"))
    out = np.zeros(BUCKETS, np.int64)
    for row in gains.collect():
        out[row.bucket] = row.gain
    return out


def importance_weights(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``n_features`` and ``weight`` of every row of
    ``docs``: the mean gain of its features towards ``target``, a table with a
    column ``text``, in thousandths and rounded down.

    A null or empty text, or one without words, has no features and weight 0.
    Repeated rows each get a row.  Against an empty target all weights come
    from the corpus alone, and an empty corpus gives an empty table.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    gains = bucket_gains(docs, target)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, SLICE):
                batch = whole.slice(start, SLICE)
                n_words, owner, buckets = bucketed_features(batch.column("text"))
                order = np.argsort(owner, kind="stable")
                n = np.bincount(owner, minlength=batch.num_rows)
                sums = np.concatenate([[0], np.cumsum(gains.take(buckets[order]))])
                ends = np.cumsum(n)
                total = sums[ends] - sums[ends - n]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), pa.array(n_words.astype(np.int64)), pa.array(n.astype(np.int64)),
                     pa.array(total // np.maximum(n, 1))], ["key", "n_words", "n_features", "weight"])

    kind = docs.schema["key"].dataType.simpleString()
    return (docs.mapInArrow(weigh, f"key {kind}, n_words long, n_features long, weight long")
            .withColumnRenamed("key", key))


def noise(key: str, seed: int) -> F.Column:
    """Gumbel noise in thousandths, rounded down, fixed by the seed and the key."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def draw(weighted: DataFrame, percent: int, min_words: int, seed: int, key: str = "doc_id") -> DataFrame:
    """Add ``score``, weight plus noise, and ``rank``: 1, 2, 3 ... for the
    ``percent`` of documents with at least ``min_words`` words that score
    highest, ties to the smaller key, and null for all others.

    Ranks are counted without gathering the documents: they are dealt to tasks
    by ranges of the score, and each range starts where the ones before it end.
    """
    scored = materialize(weighted.withColumn("score", F.col("weight") + noise(key, seed)))
    eligible = F.col("n_words") >= min_words
    row = F.monotonically_increasing_id()
    ranged = materialize(
        scored.where(eligible).repartitionByRange(F.desc("score"), F.asc(key)).sortWithinPartitions(F.desc("score"), F.asc(key))
        .withColumn("_range", F.shiftright(row, 33)).withColumn("_row", row.bitwiseAND(F.lit((1 << 33) - 1))))
    sizes = ranged.groupBy("_range").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    drawn = ranged.count() * percent // 100
    place = F.col("_start") + F.col("_row") + 1
    ranked = ranged.join(F.broadcast(starts), "_range").withColumn("rank", F.when(place <= drawn, place))
    return (ranked.select(*scored.columns, "rank")
            .unionByName(scored.where(~eligible).withColumn("rank", F.lit(None).cast("long"))))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Draw a quarter of the documents, favouring those that read like the
    benchmark texts; every document is returned with its score."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    weighted = importance_weights(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return draw(weighted, percent=25, min_words=20, seed=7).select("doc_id", "n_features", "weight", "score", "rank")
