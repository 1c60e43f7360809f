"""Shared steps of the vector searches: usable rows, copies, and blocks of
queries that visit every shard of an index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from abode.session import materialize

# Queries that one task searches together.
BLOCK = 256


def usable(vector: Column) -> Column:
    """False for vectors that are null, empty, all zero, or hold a null or
    non-finite component."""
    finite = F.forall(vector, lambda x: F.coalesce(x - x == F.lit(0), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def numbered(vectors: DataFrame, queries: Column, key: str, vector: str, value: Column) -> DataFrame:
    """Usable rows as ``key``, ``value`` and ``asks`` (is it a query), written
    out.  Rows without a key are left out, and repeated keys are one row."""
    return materialize(vectors.where(usable(F.col(vector)) & F.col(key).isNotNull())
                       .select(F.col(key).cast("long").alias("key"), value.alias("value"),
                               F.coalesce(queries, F.lit(False)).alias("asks"))
                       .dropDuplicates(["key"]))


def shards(rows: DataFrame, k: int, size: int) -> DataFrame:
    """Distinct values dealt into shards of about ``size`` by hash: ``width``,
    ``shard``, and the list ``held`` of values with their ``k + 1`` smallest
    keys, which is all that one query's result can take from a value."""
    n = -(-rows.count() // size) or 1
    first = F.row_number().over(Window.partitionBy("value").orderBy("key"))
    return (rows.select("key", "value").withColumn("n", first).where(F.col("n") <= k + 1)
            .groupBy("value").agg(F.sort_array(F.collect_list("key")).alias("keys"))
            .withColumn("shard", F.pmod(F.xxhash64("value"), F.lit(n)).cast("int"))
            .groupBy(F.size("value").alias("width"), "shard")
            .agg(F.sort_array(F.collect_list(F.struct("value", "keys"))).alias("held")))


def ask(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Every block of queries next to every row of ``index`` that holds values
    of the same width; the queries are the list ``asked``."""
    asked = rows.where("asks").select("key", "value")
    n = -(-asked.count() // BLOCK) or 1
    blocks = (asked.groupBy(F.size("value").alias("width"), F.pmod(F.xxhash64("key"), F.lit(n)).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("key", "value"))).alias("asked")))
    places = index.select("width", "shard")
    return (blocks.join(places, "width").repartition("width", "shard", "block")
            .join(index, ["width", "shard"]))


def nearest(found: DataFrame, k: int, distance: str) -> DataFrame:
    """The ``k`` nearest of what the shards returned for each query."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(distance, "key"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)
