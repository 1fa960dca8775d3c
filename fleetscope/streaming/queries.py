"""The telemetry stream jobs as Structured Streaming queries.

Each function builds on a stream of broker records (a Kafka subscription
or a staged replay), decodes it, applies the event-time watermark and the
operator, and starts a query whose sink is idempotent per micro-batch.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from contextlib import contextmanager
from threading import Thread

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetscope.operators import decode, windows

_NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
_PARTITIONS = "spark.sql.shuffle.partitions"

#: Checkpoint files on a local file system, which renames files in one step and keeps a checksum of each.
_LOCAL_CHECKPOINTS = {
    "spark.sql.streaming.checkpointFileManagerClass":
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

#: Messages of one micro-batch that a single state partition takes.
MESSAGES_PER_PARTITION = 5_000


@contextmanager
def state_partitions(spark: SparkSession, messages: int, per_partition: int = MESSAGES_PER_PARTITION):
    """Queries started inside keep their state in as many partitions as
    micro-batches of up to ``messages`` call for.

    Every micro-batch opens and commits each state partition, however few rows
    it has, so the session's number, meant for large batch jobs, would take most
    of a small batch's time.  A query that resumes keeps the number it began with.
    """
    previous = spark.conf.get(_PARTITIONS)
    spark.conf.set(_PARTITIONS, str(max(1, -(-messages // per_partition))))
    try:
        yield
    finally:
        spark.conf.set(_PARTITIONS, previous)


@contextmanager
def closing_batches(spark: SparkSession, enabled: bool):
    """Whether queries started inside end with a batch that closes windows.

    Once its source is empty, a query runs one more micro-batch without data,
    which emits the windows that the last watermark closes.  That batch also
    moves the mark behind which the next rows are late, so a query that is to
    go on as if it had never stopped must do without it until its last run.
    Queries copy the session's settings when they start, so the previous value
    is restored after.
    """
    previous = spark.conf.get(_NO_DATA_BATCHES)
    spark.conf.set(_NO_DATA_BATCHES, str(enabled).lower())
    try:
        yield
    finally:
        spark.conf.set(_NO_DATA_BATCHES, previous)


@contextmanager
def checkpoint_files(spark: SparkSession, folder: str):
    """Queries that run inside write their checkpoints below ``folder`` in the way its file system needs.

    A micro-batch writes some ten small checkpoint files.  Spark's default way
    to write them looks up links before each rename and adds a second checksum.
    On a local or mounted folder both start other programs, which takes more
    time than a small batch's own work.  Other file systems keep the default.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    local = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri().getScheme() == "file"
    chosen = _LOCAL_CHECKPOINTS if local else {}
    previous = {key: spark.conf.get(key, None) for key in chosen}
    for key, value in chosen.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def watermarked_readings(records: DataFrame, delay="30 seconds",
                         keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Keyed readings of a record stream with an event-time watermark.

    Messages without a VM id are dropped before the watermark, so they do
    not move it; readings without an event time move nothing and join no
    window.
    """
    return decode.readings_from_messages(records, keep).withWatermark("event_time", str(delay))


def start(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
          output_mode: str = "append", processing_time: str | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start ``df`` with a ``foreachBatch`` sink and its own checkpoint.

    Without ``processing_time`` each micro-batch starts as soon as the
    previous one ends.  Restarting with the same checkpoint resumes after
    the last committed micro-batch.
    """
    writer = (df.writeStream.foreachBatch(sink)
              .outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_end(*running: StreamingQuery, poll_seconds: float = 0.2) -> None:
    """Let queries consume everything their source holds, including the
    final no-data micro-batch that emits the windows the last watermark
    closes, then stop them.

    All queries are watched together: as soon as one fails, the others are
    stopped and its error is raised.
    """
    waiting = [Thread(target=_finish, args=(query,), daemon=True) for query in running]
    try:
        for thread in waiting:
            thread.start()
        while any(thread.is_alive() for thread in waiting) and all(query.isActive for query in running):
            time.sleep(poll_seconds)
    finally:
        for query in running:
            query.stop()
    for query in running:
        error = query.exception()
        if error is not None:
            raise error


def _finish(query: StreamingQuery) -> None:
    try:
        query.processAllAvailable()
    except Exception:
        # The query's own exception() has the error for the caller.
        return


def run_until_failure(spark: SparkSession, *running: StreamingQuery) -> None:
    """Block while live queries run; when one ends, stop the others and raise its error."""
    try:
        spark.streams.awaitAnyTermination()
    finally:
        for query in running:
            query.stop()


def moving_average_stream(readings: DataFrame, size="60 seconds", slide="20 seconds") -> DataFrame:
    """Sliding-window statistics per VM, emitted once per window in append
    mode, after the watermark passes the window's end."""
    return windows.moving_average(readings, size, slide)


def sample_hold_stream(readings: DataFrame, size="300 seconds", slide="10 seconds",
                       fill: float = 0.0) -> DataFrame:
    """Last known CPU per VM and window (``slide=None``: tumbling)."""
    return windows.sample_hold(readings, size, slide, fill)


def hot_window_stream(readings: DataFrame, threshold: float = 80.0) -> DataFrame:
    """Closed moving-average windows whose mean CPU reaches ``threshold``."""
    aggregates = windows.moving_average(readings)
    return (aggregates.where(F.col("avg_cpu") >= F.lit(float(threshold)))
            .select("window_start", "vm_id", "avg_cpu", "record_count"))


def vm_minute_stream(readings: DataFrame, bucket="60 seconds") -> DataFrame:
    """Per VM and closed minute: mean CPU, readings and peak, emitted once
    when the watermark passes the minute, for the fleet-load rollup."""
    from pyspark.sql import functions as F

    from fleetscope.operators.windows import _seconds_text

    return (readings.where(F.col("event_time").isNotNull())
            .groupBy(F.window("event_time", _seconds_text(bucket)).alias("window"), "vm_id")
            .agg(F.avg("avg_cpu").alias("vm_mean"),
                 F.count(F.lit(1)).alias("n"),
                 F.max("max_cpu").alias("vm_peak")))


def message_quality_stream(records: DataFrame, bucket="60 seconds", delay="30 seconds") -> DataFrame:
    """Messages per arrival minute and first unusable reason (``ok`` when
    usable), each minute emitted once the arrival-time watermark passes it.

    Arrival time only grows within a topic partition, so the watermark on
    it loses nothing but messages held back longer than ``delay``.
    """
    from pyspark.sql import functions as F

    from fleetscope.operators.windows import _seconds_text

    classified = decode.classify_messages(records, keep=("broker_time",))
    return (classified.withWatermark("broker_time", str(delay))
            .groupBy(F.window("broker_time", _seconds_text(bucket)).alias("window"),
                     F.coalesce("reason", F.lit("ok")).alias("reason"))
            .agg(F.count(F.lit(1)).alias("messages"))
            .select(F.col("window.start").alias("minute"), "reason", "messages"))
