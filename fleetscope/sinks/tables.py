"""Partitioned Parquet tables with partition-level overwrite."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.timecols import utc_day


def with_day(df: DataFrame, time_col: str, day_col: str = "day") -> DataFrame:
    """Prepend the UTC date of ``time_col`` as ``day``."""
    return df.select(utc_day(time_col).alias(day_col), *df.columns)


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str],
                      replace_partitions: bool = True) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_by``.

    With ``replace_partitions`` only the partitions present in ``df`` are
    replaced (dynamic partition overwrite): a rerun replaces its own days
    and leaves every other day untouched, so retries never duplicate rows.
    Otherwise rows are appended.
    """
    writer = df.write.partitionBy(*partition_by)
    if replace_partitions:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` in place of the whole table, days it no longer has included."""
    (df.write.partitionBy(*partition_by).mode("overwrite")
     .option("partitionOverwriteMode", "static").parquet(path))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether :func:`replace_table` has written a table at ``path`` to its end."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def write_checked(checked: DataFrame, valid_path: str, rejects_path: str,
                  partition_by: Sequence[str] = (), replace_partitions: bool = True) -> None:
    """Split rows carrying ``valid``/``reason`` into two outputs: valid rows
    without the check columns, and rejects with their reason.

    Partitioned outputs replace only the partitions written; unpartitioned
    outputs must not exist yet.  The split reads ``checked`` twice, so it is
    persisted for the two writes.
    """
    checked = checked.persist()
    try:
        valid = checked.where(F.col("valid")).drop("valid", "reason")
        rejects = checked.where(~F.col("valid")).drop("valid")
        if partition_by:
            write_partitioned(valid, valid_path, partition_by, replace_partitions)
            write_partitioned(rejects, rejects_path, partition_by, replace_partitions)
        else:
            valid.write.mode("errorifexists").parquet(valid_path)
            rejects.write.mode("errorifexists").parquet(rejects_path)
    finally:
        checked.unpersist()
