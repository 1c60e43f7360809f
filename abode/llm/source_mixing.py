"""Mixing the sources of a corpus to target weights.

Each source's share of all tokens is raised to an exponent between 0 (all
sources weigh the same) and 1 (weights follow size).  The exponent is found by
bisection, so that the weights have a wanted entropy or no source repeats more
often than allowed.  Weights become documents in blocks: a source due 2.4
times its size gives two whole permutations of its documents, and from a third
the first documents that fit the rest of its budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from abode.llm.byte_tokens import encoder, rank_file, token_ids
from abode.session import materialize

STEPS = 16
# A source's permutation is cut in two steps: to one of this many stretches,
# then within it, so that no task sorts a whole source.
STRETCHES = 4096


def count_words(text: Column) -> Column:
    """Words between white space: a quick size, for languages that have them."""
    return F.regexp_count(text, F.lit(r"\S+"))


def token_sizes(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """``key``, ``source`` and ``n_tokens`` of every row, in one pass over the
    texts.  Tokens of a byte-level vocabulary measure texts of all languages,
    also of those written without spaces.  Null and empty texts have none."""
    rows = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), F.col(text).alias("text"))
    ranks = rank_file()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(ranks)
        for batch in batches:
            sizes = [len(token_ids(tool, text.as_py() or "")) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("source"), pa.array(sizes, pa.int64())],
                                             ["key", "source", "n_tokens"])

    kinds = [rows.schema[c].dataType.simpleString() for c in ("key", "source")]
    sizes = rows.mapInArrow(count, f"key {kinds[0]}, source {kinds[1]}, n_tokens long")
    return materialize(sizes.toDF(key, source, "n_tokens"))


def find_exponent(shares: DataFrame, repeats: float | None = None, entropy: float | None = None,
                  passes: float | None = 1.0) -> tuple[float, float, float]:
    """Bisect the exponent over ``shares`` (column ``share``, positive, one row
    per source).  Returns it with two factors: a source's weight is the first
    times ``share ** exponent``, and its number of repeats is the second times
    ``share ** (exponent - 1)``.

    ``entropy`` is the wanted entropy of the weights as a part of the largest
    possible; otherwise the weights are as even as ``repeats`` allows.
    ``passes`` is the budget in corpus sizes; with None it is what it takes to
    read the largest source once.  Every step is one aggregation, so there may
    be any number of sources.
    """
    def measure(a: float):
        power = F.pow("share", F.lit(a))
        row = shares.select(F.sum(power), F.sum(power * F.log("share")), F.max(power / F.col("share")),
                            F.min(power / F.col("share")), F.count("*")).first()
        z, logs, highest, lowest, n = row
        per_share = 1 / lowest if passes is None else passes / z
        spread = (log(z) - a * logs / z) / log(n) if n > 1 else 1.0
        return z, per_share, highest * per_share, spread

    low, high = 0.0, 1.0
    for _ in range(STEPS):
        a = (low + high) / 2
        _, _, most, spread = measure(a)
        if (spread > entropy) if entropy is not None else (most > repeats):
            low = a
        else:
            high = a
    z, per_share, _, _ = measure(high)
    return high, 1 / z, per_share


def plan_mixture(docs: DataFrame, size: Column, key: str = "doc_id", source: str = "source", seed: int = 1,
                 repeats: float | None = 4.0, entropy: float | None = None,
                 passes: float | None = 1.0) -> DataFrame:
    """One row per source: ``source``, ``weight``, ``repeats`` (its budget in
    sizes of the source), ``blocks`` (whole permutations) and ``cut``, the
    place up to which the next permutation is read (null: not at all)."""
    rows = materialize(docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                                   F.greatest(F.lit(1), F.coalesce(size, F.lit(0))).cast("long").alias("size")))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("total"))
    corpus = sizes.agg(F.sum("total")).first()[0]
    if corpus is None:
        return docs.sparkSession.createDataFrame([], f"source {docs.schema[source].dataType.simpleString()}, "
                                                     "weight double, repeats double, blocks int, cut long")
    shares = materialize(sizes.withColumn("share", F.col("total") / F.lit(corpus)))
    exponent, per_weight, per_share = find_exponent(shares, repeats, entropy, passes)
    plan = shares.select(
        "source", "total", (F.pow("share", F.lit(exponent)) * per_weight).alias("weight"),
        F.round(F.pow("share", F.lit(exponent - 1)) * per_share, 9).alias("repeats"))
    plan = plan.withColumn("blocks", F.floor("repeats").cast("int"))
    plan = materialize(plan.withColumn("rest", (F.col("repeats") - F.col("blocks")) * F.col("total")))

    # Tokens before each stretch of the last permutation, then before each
    # document of the stretch in which the budget runs out.
    bits = 63 - (STRETCHES - 1).bit_length()
    due = plan.select(F.col("source").alias("of"), "blocks", "rest")
    placed = (rows.join(due, rows.source.eqNullSafe(due.of))
              .select("of", "size", "rest", place(F.lit(seed), F.col("blocks"), F.col("key")).alias("place"))
              .withColumn("stretch", F.shiftright("place", bits)))
    so_far = F.sum("size").over(Window.partitionBy("of").orderBy("stretch"))
    last = (placed.groupBy("of", "stretch").agg(F.sum("size").alias("size"), F.first("rest").alias("rest"))
            .withColumn("before", so_far - F.col("size"))
            .where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("size") > F.col("rest")))
            .select(F.col("of").alias("last_of"), F.col("stretch").alias("last_stretch"), "before"))
    read = F.col("before") + F.sum("size").over(Window.partitionBy("of").orderBy("place"))
    cuts = (placed.join(last, F.col("of").eqNullSafe(F.col("last_of")) & (F.col("stretch") == F.col("last_stretch")))
            .withColumn("read", read).groupBy("of").agg(F.coalesce(
                F.max(F.when(F.col("read") <= F.col("rest"), F.col("place"))),
                F.first(F.shiftleft("stretch", bits)) - 1).alias("cut")))
    return materialize(plan.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left")
                       .select("source", "weight", "repeats", "blocks", "cut"))


def place(seed: Column, block: Column, key: Column) -> Column:
    """A document's place in one permutation of its source, from 0 to 2^63."""
    return F.shiftrightunsigned(F.xxhash64(seed, block, key), 1)


def mix_sources(docs: DataFrame, plan: DataFrame, key: str = "doc_id", source: str = "source", seed: int = 1,
                block: str = "block", position: str = "position") -> DataFrame:
    """The documents as often as ``plan`` (see :func:`plan_mixture`, made with
    the same seed) reads them.

    ``block`` numbers the permutation a row belongs to and ``position``, from 0
    to about 1, orders the mixture so that every stretch of it has the target
    weights.  Null sources are one source; documents without words count as
    one word; rows with equal keys share a place, so they are read or left out
    together.  Columns named like the two new ones are replaced.
    """
    # The rows travel as one column, so none of theirs can clash with the plan's.
    rows = docs.select(F.struct(*[c for c in docs.columns if c not in (block, position)]).alias("row"),
                       F.col(key).alias("key"), F.col(source).alias("of"))
    last = place(F.lit(seed), F.col("blocks"), F.col("key")) <= F.col("cut")
    n = F.col("blocks") + F.coalesce(last.cast("int"), F.lit(0))
    read = (rows.join(plan, F.col("of").eqNullSafe(F.col("source"))).where(n > 0)
            .select("row", "key", "repeats", F.explode(F.sequence(F.lit(0), n - 1)).alias("block")))
    at = place(F.lit(seed), F.col("block"), F.col("key")) / F.lit(2.0 ** 63)
    return read.select("row.*", F.col("block").alias(block), ((F.col("block") + at) / F.col("repeats")).alias(position))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """A training mixture of one corpus size whose weights have at least 95% of
    the largest possible entropy: one row per reading of a document, with its
    position."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    plan = plan_mixture(token_sizes(docs), F.col("n_tokens"), entropy=0.95)
    return mix_sources(docs.select("doc_id", "source"), plan)
