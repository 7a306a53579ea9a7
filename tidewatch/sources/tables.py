"""Reading the project's Parquet tables and sizing joins against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``limit`` rows.

    Beyond the limit the table is returned unmarked, so Spark plans a
    shuffle join (with AQE free to re-plan at run time).
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin repartition when ``df`` has fewer partitions than the cluster has cores.

    Used before CPU-heavy work (model scoring, iterative fitting) on inputs
    that arrive as one or a few large splits.  An input already split at
    least that finely is returned untouched, so on a large table this adds
    no shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def materialise(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and continue from the written copy.

    Used before a table is scanned several times (percentile refinement, flag
    joins, iterative fits) so that expensive columns such as model scores are
    computed once, and a lost executor costs a re-read rather than a
    recomputation.  (A reliable ``checkpoint()`` would compute the plan twice
    unless it were also cached.)
    """
    from tidewatch.workspace import new_work_dir

    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row table (a global aggregate) to every row of ``df``.

    An equi-join on a constant key with the one-row side broadcast: each task
    of ``df`` reads the row locally and nothing else moves.
    """
    key = "_tw_one"
    right = F.broadcast(one_row.withColumn(key, F.lit(0)))
    return df.withColumn(key, F.lit(0)).join(right, key, "inner").drop(key)
