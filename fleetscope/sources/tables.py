"""Landed input tables and stored result tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetscope.functions.timecols import to_utc_datetime


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of one-Parquet-per-table inputs."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The columns of ``schema`` of a stored table; no rows if nothing was ever written there."""
    names = StructType.fromDDL(schema).fieldNames()
    try:
        return spark.read.schema(schema).parquet(path).select(*names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_time_range(spark: SparkSession, path: str, start=None, end=None,
                    time_col: str = "window_start", day_col: str = "day") -> DataFrame:
    """Rows of a day-partitioned table with ``start <= time_col <= end``.

    Both bounds are inclusive and optional.  The same bounds are stated on
    the ``day`` partition column, so the scan lists only the partitions
    whose day overlaps the range (``PartitionFilters`` in the plan).
    """
    df = spark.read.parquet(path)
    start_ts, end_ts = to_utc_datetime(start), to_utc_datetime(end)
    t = F.col(time_col)
    if start_ts is not None:
        df = df.where(F.col(day_col) >= F.lit(start_ts.date())).where(t >= F.lit(start_ts))
    if end_ts is not None:
        df = df.where(F.col(day_col) <= F.lit(end_ts.date())).where(t <= F.lit(end_ts))
    return df
