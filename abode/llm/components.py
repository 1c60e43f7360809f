"""Connected components of a table of links, computed by Spark jobs only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abode.session import materialize, shuffled


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns ``a`` and ``b``, long) with the
    smallest node it is connected to: columns ``node`` and ``root``.

    Rounds of two steps turn each component into a star around its smallest
    node.  First every node hands its larger neighbours to its smallest one,
    then every node hands its smaller neighbours and itself to the smallest.
    The number of rounds grows with the logarithm of the component sizes.
    Each round is written out, so a lost executor repeats one round at most.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, last = materialize(links.distinct()), None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        links = (both.join(shuffled(smallest), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        smallest = links.groupBy("a").agg(F.min("b").alias("low"))
        links = (links.join(shuffled(smallest), "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(smallest).distinct())
        links = materialize(links)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            break
        last = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct())
