"""Language-model scores of documents under their own corpus.

A word is as likely as the corpus makes it after the word before: the count of
the pair divided by the count of the first word.  A pair seen too rarely backs
off to the word's own frequency times a constant, and so on for longer n-grams
(stupid backoff).  Scores are logarithms, summed per document.

N-grams are counted in a table partitioned by their hash.  Documents travel in
chunks: each chunk sends its distinct n-grams to the partitions, which return
the corpus counts in the same order, and the chunk joins them to its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abode.llm.hashing import ODD, extend, mix, word_hashes
from abode.session import materialize

BACKOFF = 0.4
# Words in a chunk of documents and distinct n-grams in a partition, about.
CHUNK = 4_000_000
PARTITION = 2_000_000


def _squeeze(numbers: np.ndarray) -> bytes:
    """Compressed whole numbers, most of them small: first the lowest byte of
    each, then the next, and so on."""
    return zstandard.compress(numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes())


def _expand(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _chunks(docs: DataFrame) -> DataFrame:
    """Documents packed into chunks: keys, numbers of words, the distinct word
    hashes from the most frequent on, and every word as its place among those."""
    kind = docs.schema["key"].dataType.simpleString()
    schema = f"chunk long, keys array<{kind}>, lengths array<int>, n_words long, vocabulary array<long>, words binary"

    def pack(batches):
        number, keys, words, size = TaskContext.get().partitionId() << 20, [], [], 0

        def packed():
            vocabulary, places, counts = np.unique(np.concatenate(words), return_inverse=True, return_counts=True)
            order = np.argsort(-counts)
            ranks = np.empty(len(order), np.int32)
            ranks[order] = np.arange(len(order))
            columns = [[number], [keys], [[len(w) for w in words]], [size], [vocabulary[order].view(np.int64)],
                       [_squeeze(ranks[places])]]
            types = [pa.int64(), pa.list_(key_type), pa.list_(pa.int32()), pa.int64(), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                              ["chunk", "keys", "lengths", "n_words", "vocabulary", "words"])

        for batch in batches:
            key_type = batch.column("key").type
            for key, text in zip(batch.column("key"), batch.column("text")):
                keys.append(key.as_py())
                words.append(word_hashes(text.as_py()))
                size += len(words[-1])
                if size >= CHUNK:
                    yield packed()
                    number, keys, words, size = number + 1, [], [], 0
        if keys:
            yield packed()

    return docs.mapInArrow(pack, schema)


def _ngrams(chunk: pa.Table | pa.RecordBatch, row: int, order: int) -> Iterator[np.ndarray]:
    """For each n up to ``order`` in turn, the hash of the n-gram that ends at
    each word of a chunk; 0 where the document has fewer words before it."""
    lengths, vocabulary = (chunk.column(c)[row].values.to_numpy() for c in ("lengths", "vocabulary"))
    words = vocabulary.view(np.uint64)[_expand(chunk.column("words")[row].as_py(), np.int32)]
    place = np.arange(len(words), dtype=np.int32) - np.repeat(np.cumsum(lengths, dtype=np.int32) - lengths, lengths)
    grams = mix(words + ODD) | np.uint64(1)
    yield grams
    for n in range(2, order + 1):
        longer = np.zeros_like(words)
        longer[1:] = extend(grams[:-1], words[1:]) | np.uint64(1)
        longer[place < n - 1] = 0
        grams = longer
        yield grams


def backoff_scores(docs: DataFrame, key: str = "doc_id", text: str = "text", order: int = 2,
                   least: int = 2) -> DataFrame:
    """``key``, ``n_words``, ``log_score`` (the summed natural logarithm of
    each word's score) and ``mean_score`` (per word) of every document.

    Counts come from all rows, repeated ones included.  N-grams of two and more
    words count as seen from ``least`` occurrences on.  Null texts and texts
    without words have ``log_score`` 0 and a null mean.  Rows with null or
    repeated keys are scored one by one, other columns are ignored, and an empty
    table gives an empty result.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = docs.schema["key"].dataType.simpleString()
    chunks = materialize(_chunks(docs))
    n_words = chunks.agg(F.sum("n_words")).first()[0] or 0
    parts = 1 + n_words * order // PARTITION

    def send(batches):
        width = np.uint64((2 ** 64 - 1) // parts)
        for batch in batches:
            for row in range(batch.num_rows):
                for n, grams in enumerate(_ngrams(batch, row, order)):
                    found, counts = np.unique(grams[grams > 0], return_counts=True)
                    # Each partition takes an equal range of hashes.  Only those
                    # that get n-grams get a row, so rows never outnumber words.
                    part = np.minimum(found // width, np.uint64(parts - 1)).astype(np.int64)
                    starts = np.flatnonzero(np.diff(part, prepend=-1))
                    for p, h, c in zip(part[starts], np.split(found, starts[1:]), np.split(counts, starts[1:])):
                        yield pa.RecordBatch.from_pydict({
                            "part": pa.array([p], pa.int64()), "chunk": batch.column("chunk").slice(row, 1),
                            "n": pa.array([n], pa.int32()),
                            # Sorted hashes lie close together: their distances take less room.
                            "ngrams": pa.array([_squeeze(np.diff(h, prepend=np.uint64(0)))], pa.binary()),
                            "counts": pa.array([_squeeze(c.astype(np.uint32))], pa.binary())})

    def count(table):
        hashes = [np.cumsum(_expand(x.as_py(), np.uint64), dtype=np.uint64) for x in table.column("ngrams")]
        counts = [_expand(x.as_py(), np.uint32) for x in table.column("counts")]
        _, places = np.unique(np.concatenate(hashes), return_inverse=True)
        totals = np.bincount(places, np.concatenate(counts))[places].astype(np.int64)
        back = np.split(totals, np.cumsum([len(h) for h in hashes])[:-1])
        return pa.table({"part": table.column("part"), "chunk": table.column("chunk"), "n": table.column("n"),
                         "totals": pa.array(map(_squeeze, back), pa.binary())})

    def score(left, right):
        keys, lengths = left.column("keys")[0].values, left.column("lengths")[0].values.to_numpy()
        returned = sorted(zip(*(right.column(c).to_pylist() for c in ("n", "part", "totals"))))
        scores = before = None
        for n, grams in enumerate(_ngrams(left, 0, order)):
            found, places = np.unique(grams, return_inverse=True)
            totals = np.zeros(len(found), np.int64)
            totals[found > 0] = np.concatenate([np.empty(0, np.int64), *(_expand(t, np.int64) for k, _, t in returned if k == n)])
            totals = totals[places]
            if n == 0:
                scores = np.log(totals / n_words)
            else:
                seen = np.flatnonzero((grams > 0) & (totals >= least))
                scores[grams > 0] += np.log(BACKOFF)
                scores[seen] = np.log(totals[seen] / before[seen - 1])
            before = totals
        sums = np.diff(np.concatenate([[0], np.cumsum(scores)])[np.concatenate([[0], np.cumsum(lengths)])])
        return pa.table({"key": keys, "n_words": pa.array(lengths, pa.int64()), "log_score": pa.array(sums, pa.float64())})

    totals = (chunks.select("chunk", "lengths", "vocabulary", "words").where(F.col("n_words") > 0)
              .mapInArrow(send, "part long, chunk long, n int, ngrams binary, counts binary")
              .groupBy("part").applyInArrow(count, "part long, chunk long, n int, totals binary"))
    scored = (chunks.where(F.col("n_words") > 0).groupBy("chunk").cogroup(totals.groupBy("chunk"))
              .applyInArrow(score, f"key {kind}, n_words long, log_score double"))
    silent = (chunks.where(F.col("n_words") == 0)
              .select(F.explode("keys").alias("key"), F.lit(0).cast("long").alias("n_words"), F.lit(0.0).alias("log_score")))
    return scored.union(silent).select(
        F.col("key").alias(key), "n_words", F.when(F.col("n_words") > 0, F.col("log_score")).otherwise(0.0).alias("log_score"),
        F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")).alias("mean_score"))


def document_backoff_scores(spark: SparkSession, root: str) -> DataFrame:
    """How predictable every document is given the whole corpus: low means are
    unusual or garbled text, high ones boilerplate and copies.  Sequences of
    three words count, so common pairs in a senseless order score low."""
    return backoff_scores(spark.read.parquet(f"{root}/documents.parquet"), order=3)
