"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from abode.session import materialize


def medians(rows: DataFrame, keys: list[str], value: str, name: str = "median") -> DataFrame:
    """The median of ``value`` for each combination of ``keys``: the middle value,
    or the mean of the two middle ones.  NULL values don't count, and groups
    without values or with a NULL key have no row.

    Equal values are counted first.  The counts are then sorted over all tasks,
    so a crowded group is cut into slices; their totals show which slices hold the
    middle, and only those are looked through.
    """
    counted = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    slices = materialize(counted.repartitionByRange(*keys, value).withColumn("_slice", F.spark_partition_id()))
    group = Window.partitionBy(*keys)
    totals = (slices.groupBy(*keys, "_slice").agg(F.sum("_n").alias("_size"))
              .withColumns({"_end": F.sum("_size").over(group.orderBy("_slice")), "_all": F.sum("_size").over(group)})
              # Ranks from 1 of the two middle values, which are one if the number is odd.
              .withColumns({"_low": F.floor((F.col("_all") + 1) / 2), "_high": F.floor((F.col("_all") + 2) / 2)})
              .where((F.col("_end") >= F.col("_low")) & (F.col("_end") - F.col("_size") < F.col("_high"))))
    within = F.sum("_n").over(Window.partitionBy(*keys, "_slice").orderBy(value))
    ranked = slices.join(totals, [*keys, "_slice"]).withColumn("_rank", F.col("_end") - F.col("_size") + within)
    middle = ranked.where((F.col("_rank") >= F.col("_low")) & (F.col("_rank") - F.col("_n") < F.col("_high")))
    return middle.groupBy(*keys).agg(((F.min(value) + F.max(value)) / 2).alias(name))
