"""Replay a landed topic table as a file stream, one micro-batch per slice.

A live deployment reads the topic itself (``sources.read_message_stream``).
To re-run the stream jobs over landed messages with the same micro-batch
boundaries every time, the messages are staged as one Parquet file per
arrival slice (by default one UTC minute of ``broker_time``) and the files
get increasing modification times, so the file source, limited to one file
per trigger, turns each slice into exactly one micro-batch, in arrival
order.  A slice is written by one task (one file per micro-batch), which
suits replays; a live topic spreads its load over the topic's partitions.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.functions.timecols import duration_seconds
from fleetscope.schemas import MESSAGE_SCHEMA
from fleetscope.sources.tables import read_stored

SLICE_COLUMN = "slice"

REPLAY_SCHEMA = T.StructType(MESSAGE_SCHEMA.fields + [T.StructField(SLICE_COLUMN, T.LongType())])


def arrival_slice(width="60 seconds", col: str = "broker_time"):
    """Index of the epoch-aligned arrival slice of a message."""
    width_us = int(duration_seconds(width) * 1_000_000)
    micros = F.unix_micros(col)
    return F.floor(micros / F.lit(width_us)).cast("long")


def stage_replay(spark: SparkSession, messages: DataFrame, folder: str,
                 width="60 seconds") -> int:
    """Write ``messages`` under ``folder``, one file per arrival slice, with
    modification times rising in slice order.  Returns the file count.

    Can be called again with later messages to extend the same replay; the
    new files are dated after the existing ones.
    """
    staged = messages.select(*MESSAGE_SCHEMA.fieldNames(), arrival_slice(width).alias(SLICE_COLUMN))
    (staged.repartition(SLICE_COLUMN)
     .write.mode("append").partitionBy(SLICE_COLUMN).parquet(folder))
    return _date_files_by_slice(spark, folder)


def _date_files_by_slice(spark: SparkSession, folder: str) -> int:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(conf)
    # Unlike a recursive listing, a pattern does not look up each file's owner.
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(root, f"{SLICE_COLUMN}=*/*.parquet")) or []
    paths = [status.getPath() for status in found]
    files = [(int(path.getParent().getName().split("=", 1)[1]), path.getName(), path) for path in paths]
    files.sort(key=lambda f: (f[0], f[1]))
    # One second apart, starting a little in the past so that every file
    # stays well inside the source's maximum file age.
    start_ms = int(time.time() * 1000) - 1000 * len(files)
    for i, (_, _, path) in enumerate(files):
        fs.setTimes(path, start_ms + 1000 * i, -1)
    return len(files)


def largest_slice(spark: SparkSession, folder: str) -> int:
    """Messages in the largest staged slice, which is the largest micro-batch."""
    slices = read_stored(spark, folder, f"{SLICE_COLUMN} bigint").groupBy(SLICE_COLUMN).count()
    return slices.agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]


def replay_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The staged messages as a stream, one slice file per micro-batch."""
    return (spark.readStream.schema(REPLAY_SCHEMA)
            .option("maxFilesPerTrigger", 1)
            .parquet(folder))
