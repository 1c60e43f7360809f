"""Session helpers: a tuned local session for tests and command-line runs,
and a shared scratch location for materialized intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and splits
# skewed shuffle partitions at run time; UTC keeps date boundaries stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "abode", driver_memory: str = "8g") -> SparkSession:
    """A local-mode session with the recommended settings and no web UI."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", driver_memory)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores)))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    On a cluster ``spark.checkpoint.dir`` must be set to storage every
    executor can reach.  Only a local-mode session without the setting gets a
    fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="abode-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one job's outputs."""
    return f"{checkpoint_root(spark)}/abode/{name}-{uuid.uuid4().hex[:12]}"


def shuffled(df):
    """A side of a join that is dealt by key instead of being copied whole to every
    executor through the driver.

    The planner judges a saved table by its compressed files.  Rows that repeat
    long values take a hundred times more memory than that, so a table that grows
    with the input must not be left to its estimate.
    """
    return df.hint("merge")


def materialize(df):
    """Write a DataFrame as a Parquet table in the shared checkpoint folder
    and read it back.

    Used for intermediate tables that several later actions reuse (decoded
    criteria, prepared searches, per-pass results): the expensive work runs
    once, the lineage is cut, a lost executor re-reads files instead of
    recomputing, and the planner sees how small a small result is.  Joins
    with tables that grow with the input are to name them :func:`shuffled`.
    """
    spark = df.sparkSession
    path = work_dir(spark, "table")
    df.write.parquet(path)
    # With its columns given, no job has to look them up in the files.
    return spark.read.schema(df.schema).parquet(path)
