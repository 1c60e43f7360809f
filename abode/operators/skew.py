"""Joins that stay balanced when one key holds a large share of the work.

A hash or sort-merge join sends every row of a key to one task.  If a building
complex puts a third of all listings under one grid cube or one position, that
task does a third of the work, and far more if many searches are centered there
too.  ``salted_join`` finds such keys from counts of both sides, spreads the big
side's rows of each over buckets, and copies the small side's rows of that key to
every bucket.  All other keys join as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abode.session import materialize, shuffled

# Rows and pairs of rows that one task may take for a key.
ROWS_PER_BUCKET = 200_000
PAIRS_PER_BUCKET = 50_000_000


def hot_keys(big: DataFrame, keys: list[str], small: DataFrame | None = None,
             rows_per_bucket: int | None = None, pairs_per_bucket: int | None = None) -> DataFrame:
    """Keys with more than ``rows_per_bucket`` rows in ``big`` or, with ``small``
    given, more than ``pairs_per_bucket`` pairs, and ``_salts``, the number of
    buckets each is spread over."""
    buckets = F.col("_n") / F.lit(rows_per_bucket or ROWS_PER_BUCKET)
    sizes = big.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    if small is not None:
        sizes = sizes.join(shuffled(small.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m"))), keys)
        buckets = F.greatest(buckets, F.least("_n", F.col("_n") * F.col("_m") / F.lit(pairs_per_bucket or PAIRS_PER_BUCKET)))
    return sizes.select(*keys, F.ceil(buckets).cast("int").alias("_salts")).where(F.col("_salts") > 1)


def salted_join(big: DataFrame, small: DataFrame, keys: list[str], spread_by: str,
                hot: DataFrame | None = None) -> DataFrame:
    """Inner join of ``big`` and ``small`` on ``keys`` with hot keys salted.

    ``spread_by`` is a column of ``big`` whose hash picks the bucket (a
    row id works well).  ``hot`` may be a table from :func:`hot_keys`
    computed before.  The result has the columns of both sides, keys once, like
    ``big.join(small, keys)``.
    """
    if hot is None:
        hot = materialize(hot_keys(big, keys, small))
    # Without a hot key the join is an ordinary equi-join.
    if hot.isEmpty():
        return big.join(shuffled(small), keys)
    n = F.coalesce(F.col("_salts"), F.lit(1))
    b = big.join(hot, keys, "left").withColumn("_salt", F.pmod(F.xxhash64(F.col(spread_by)), n))
    s = small.join(hot, keys, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0), n - 1)))
    return b.drop("_salts").join(shuffled(s.drop("_salts")), [*keys, "_salt"]).drop("_salt")
