"""Stream jobs replayed over the landed message table.

Each job stages the landed broker records as one file per arrival minute,
so every run sees the same micro-batches in arrival order, then runs the
Structured Streaming query to the end of the data and returns the table it
wrote, read back.  Outputs and checkpoints live in the folder ``run``; a later
call with the same folder resumes there and adds only what new messages give.
Without one, each run gets a fresh folder below ``spark.checkpoint.dir``.

Late rows follow Spark's own rule in every job: a batch closes windows by the
latest event time of all earlier batches minus 30 s, and drops rows by the mark
of the batch before it, which the previous batch has not moved yet.

A run ends with a batch without data, which emits the windows the last messages
close.  With ``more=True`` it leaves those to the next run with the same folder:
then any number of runs gives exactly the table of a single one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.config import new_run_dir, reliable_checkpoint
from fleetscope.functions.codec import encode_reading
from fleetscope.operators import decode, windows
from fleetscope.operators.checks import missing_offsets
from fleetscope.operators.trace import parse_trace, rebase_time, trace_rejects, with_tick_index
from fleetscope.plans.trace import trace_file_scan
from fleetscope.schemas import (AGGREGATES, AGGREGATES_DDL, ARCHIVE_DDL, HELD_DDL, MEASURES, MESSAGE_SCHEMA, PAIRS_DDL,
                                READINGS_DDL)
from fleetscope.sinks.versions import correct_rows, maintain, read_versioned
from fleetscope.sources.messages import read_messages
from fleetscope.sources.tables import read_stored
from fleetscope.streaming import queries, replay, sinks

WIRE_COLUMNS = ("event_time", "vm_id", "min_cpu", "max_cpu", "avg_cpu")


def staged_records(spark: SparkSession, tables_dir: str, run: str) -> DataFrame:
    """Stage the landed messages under ``run`` and open them as a stream.

    Messages that an earlier run with this folder has staged are left out.
    """
    source = f"{run}/source"
    staged = (read_stored(spark, source, "partition int, offset bigint")
              .groupBy(F.col("partition").alias("_partition")).agg(F.max("offset").alias("_staged")))
    messages = read_messages(spark, tables_dir)
    new = (messages.join(F.broadcast(staged), F.col("partition") == F.col("_partition"), "left")
           .where(F.col("_staged").isNull() | (F.col("offset") > F.col("_staged"))))
    replay.stage_replay(spark, new.select(*messages.columns), source)
    return replay.replay_stream(spark, f"{run}/source")


def _run(spark: SparkSession, run: str, *specs, more: bool = False,
         per_partition: int = queries.MESSAGES_PER_PARTITION) -> None:
    messages = replay.largest_slice(spark, f"{run}/source")
    with queries.checkpoint_files(spark, run):
        with queries.closing_batches(spark, not more), queries.state_partitions(spark, messages, per_partition):
            running = [queries.start(df, sink, checkpoint, output_mode=mode)
                       for df, sink, checkpoint, mode in specs]
        queries.run_to_end(*running)


def stream_moving_average(spark: SparkSession, tables_dir: str, run: str | None = None,
                          more: bool = False) -> DataFrame:
    """Sliding 60 s / 20 s window statistics per VM, each window appended
    once after the watermark passes it, to a day-partitioned table."""
    run = run or new_run_dir(spark, "stream_moving_average")
    readings = queries.watermarked_readings(staged_records(spark, tables_dir, run))
    table = f"{run}/vm_cpu_aggregates"
    _run(spark, run, (queries.moving_average_stream(readings),
                 sinks.day_table_sink(table, "window_start"), f"{run}/checkpoint", "append"), more=more)
    return read_versioned(spark, table, AGGREGATES_DDL).drop("day", "batch_id")


def stream_sample_hold(spark: SparkSession, tables_dir: str, run: str | None = None, more: bool = False) -> DataFrame:
    """Last known CPU per VM over sliding 300 s windows every 10 s."""
    run = run or new_run_dir(spark, "stream_sample_hold")
    readings = queries.watermarked_readings(staged_records(spark, tables_dir, run))
    table = f"{run}/vm_metrics_held"
    _run(spark, run, (queries.sample_hold_stream(readings),
                 sinks.day_table_sink(table, "window_start"), f"{run}/checkpoint", "append"), more=more)
    return read_stored(spark, table, HELD_DDL)


def stream_sample_hold_tumbling(spark: SparkSession, tables_dir: str, run: str | None = None,
                                more: bool = False) -> DataFrame:
    """Last known CPU per VM in 30 s tumbling windows."""
    run = run or new_run_dir(spark, "stream_sample_hold_tumbling")
    readings = queries.watermarked_readings(staged_records(spark, tables_dir, run))
    table = f"{run}/vm_metrics_held"
    _run(spark, run, (queries.sample_hold_stream(readings, size="30 seconds", slide=None),
                 sinks.day_table_sink(table, "window_start"), f"{run}/checkpoint", "append"), more=more)
    return read_stored(spark, table, HELD_DDL)


def _pair_job(spark: SparkSession, tables_dir: str, name: str, prefix_len: int,
              ordered: bool, run: str | None, more: bool) -> DataFrame:
    run = run or new_run_dir(spark, name)
    readings = queries.watermarked_readings(staged_records(spark, tables_dir, run))
    table = f"{run}/vm_cpu_correlations"
    # Without a prefix each message meets all others of its bucket, so a partition takes fewer.
    _run(spark, run, (queries.pair_join_stream(readings, prefix_len=prefix_len, ordered=ordered),
                      sinks.day_table_sink(table, "window_start"), f"{run}/checkpoint", "append"), more=more,
         per_partition=queries.MESSAGES_PER_PARTITION if prefix_len else 500)
    return read_stored(spark, table, PAIRS_DDL)


def stream_pair_join(spark: SparkSession, tables_dir: str, run: str | None = None, more: bool = False) -> DataFrame:
    """Stream-stream self-join: readings of different VMs with a shared
    first id character inside each 10 s bucket."""
    return _pair_job(spark, tables_dir, "stream_pair_join", prefix_len=1, ordered=True, run=run, more=more)


def stream_pair_join_all(spark: SparkSession, tables_dir: str, run: str | None = None, more: bool = False) -> DataFrame:
    """Stream-stream join of any two different VMs per bucket, both orientations."""
    return _pair_job(spark, tables_dir, "stream_pair_join_all", prefix_len=0, ordered=False, run=run, more=more)


def stream_pair_join_keyed(spark: SparkSession, tables_dir: str, run: str | None = None,
                           more: bool = False) -> DataFrame:
    """Per-bucket VM means, paired once their bucket closes: one row per key."""
    run = run or new_run_dir(spark, "stream_pair_join_keyed")
    readings = queries.watermarked_readings(staged_records(spark, tables_dir, run))
    table = f"{run}/vm_cpu_correlations"
    _run(spark, run, (queries.bucket_mean_stream(readings),
                 sinks.pairing_sink(table), f"{run}/checkpoint", "append"), more=more)
    return read_stored(spark, table, PAIRS_DDL)


def stream_hot_window_alerts(spark: SparkSession, tables_dir: str, threshold: float = 80.0,
                             run: str | None = None, more: bool = False) -> DataFrame:
    """Closed moving-average windows at or above the red threshold."""
    run = run or new_run_dir(spark, "stream_hot_window_alerts")
    readings = queries.watermarked_readings(staged_records(spark, tables_dir, run))
    table = f"{run}/alerts"
    _run(spark, run, (queries.hot_window_stream(readings, threshold),
                 sinks.batch_table_sink(table), f"{run}/checkpoint", "append"), more=more)
    return read_stored(spark, table, "window_start timestamp, vm_id string, avg_cpu double, record_count bigint")


def stream_fleet_load(spark: SparkSession, tables_dir: str, run: str | None = None, more: bool = False) -> DataFrame:
    """Fleet load per closed minute from the message stream: mean over VMs
    of each VM's mean CPU, reporting VMs, readings and peak CPU."""
    run = run or new_run_dir(spark, "stream_fleet_load")
    readings = queries.watermarked_readings(staged_records(spark, tables_dir, run))
    table = f"{run}/fleet_load"
    _run(spark, run, (queries.vm_minute_stream(readings), sinks.fleet_load_sink(table),
                 f"{run}/checkpoint", "append"), more=more)
    return read_stored(spark, table, "minute timestamp, vms bigint, readings bigint, fleet_cpu double, "
                                     "peak_cpu double")


def stream_message_quality(spark: SparkSession, tables_dir: str, run: str | None = None,
                           more: bool = False) -> DataFrame:
    """Messages per arrival minute and first unusable reason, from the
    message stream, each minute written once it closes."""
    run = run or new_run_dir(spark, "stream_message_quality")
    records = staged_records(spark, tables_dir, run)
    table = f"{run}/message_quality"
    _run(spark, run, (queries.message_quality_stream(records), sinks.day_table_sink(table, "minute"),
                 f"{run}/checkpoint", "append"), more=more)
    return read_stored(spark, table, "minute timestamp, reason string, messages bigint")


def stream_late_rows(spark: SparkSession, tables_dir: str, run: str | None = None, more: bool = False) -> DataFrame:
    """Messages the moving-average stream discards as late, with the
    watermark of their batch; per-batch counts go to ``late_counts``."""
    run = run or new_run_dir(spark, "stream_late_rows")
    readings = decode.readings_from_messages(staged_records(spark, tables_dir, run))
    late = f"{run}/late_rows"
    _run(spark, run, (readings,
                 sinks.late_rows_sink(late, f"{run}/batch_marks", f"{run}/late_counts"),
                 f"{run}/checkpoint", "append"), more=more)
    return read_stored(spark, late, "partition int, offset bigint, event_time timestamp, vm_id string, "
                                    "watermark timestamp")


def stream_raw_landing(spark: SparkSession, tables_dir: str, run: str | None = None, more: bool = False) -> DataFrame:
    """Land every storable decoded message (late ones included) in the
    day-partitioned raw table; quarantine the rest with their reason."""
    run = run or new_run_dir(spark, "stream_raw_landing")
    records = staged_records(spark, tables_dir, run)
    classified = decode.classify_messages(records, keep=("partition", "offset", "value"))
    rows = classified.select(*WIRE_COLUMNS, F.col("reason").isNull().alias("valid"), "reason",
                             "partition", "offset", F.col("value").cast("string").alias("value"))
    table = f"{run}/vm_raw_telemetry"
    _run(spark, run, (rows, sinks.split_sink(table, f"{run}/quarantine", "event_time"),
                 f"{run}/checkpoint", "append"), more=more)
    return read_stored(spark, table, READINGS_DDL)


def aggregates_upsert(spark: SparkSession, tables_dir: str, run: str | None = None, more: bool = False) -> DataFrame:
    """Keep every window a micro-batch changes in a keyed aggregates table
    (update mode), so open windows are visible and replays never duplicate a key.

    A batch only adds its changed windows; reading takes the latest of each key."""
    run = run or new_run_dir(spark, "aggregates_upsert")
    readings = queries.watermarked_readings(staged_records(spark, tables_dir, run))
    table = f"{run}/vm_cpu_aggregates"
    _run(spark, run, (queries.moving_average_stream(readings), sinks.day_table_sink(table, "window_start"),
                 f"{run}/checkpoint", "update"), more=more)
    return read_versioned(spark, table, AGGREGATES_DDL, AGGREGATES.key).drop("day", "batch_id")


def aggregates_repair(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Correct the stream's moving averages for messages that came too late for it.

    Returns the corrected windows with the number of messages each had ``missed``.
    The table in ``run`` then equals averages over all messages, so a second
    repair lists nothing.  A repair that stops half-way has changed nothing.
    """
    run = run or new_run_dir(spark, "aggregates_repair")
    stored = stream_moving_average(spark, tables_dir, run)
    readings = decode.readings_from_messages(read_messages(spark, tables_dir))
    latest = readings.agg(F.max("event_time")).first()[0]
    closed = F.col("window_end") <= F.lit(latest) - F.expr("INTERVAL 30 SECONDS")
    counts = stored.select("window_start", "vm_id", F.col("record_count").alias("stored"))
    missed = F.col("record_count") - F.coalesce("stored", F.lit(0))
    # Listed before the table changes, so that the list doesn't depend on it any more.
    corrected = reliable_checkpoint(
        windows.moving_average(readings).where(closed).join(counts, ["window_start", "vm_id"], "left")
        .withColumn("missed", missed).where("missed > 0").select(*stored.columns, "missed"))
    correct_rows(spark, f"{run}/vm_cpu_aggregates", AGGREGATES_DDL, corrected.drop("missed"), AGGREGATES.key,
                 "window_start")
    return corrected


def stored_table_maintenance(spark: SparkSession, tables_dir: str, retention_days: int = 30,
                             run: str | None = None) -> DataFrame:
    """Merge the small files of the stream's aggregates table and expire old days.

    Returns the table read back, with its days.  The stream can go on in ``run``."""
    run = run or new_run_dir(spark, "stored_table_maintenance")
    columns = stream_moving_average(spark, tables_dir, run).columns
    table = f"{run}/vm_cpu_aggregates"
    maintain(spark, table, AGGREGATES_DDL, "window_start", dt.timedelta(retention_days), ended=True)
    return read_versioned(spark, table, AGGREGATES_DDL).select("day", *columns)


def stream_topic_archive(spark: SparkSession, tables_dir: str, run: str | None = None, more: bool = False) -> DataFrame:
    """Archive the topic's raw records by day, each (partition, offset) once.

    A later call with the same folder adds only newer records.  Ranges of offsets
    that a partition lacks are in ``missing_offsets`` beside the archive."""
    run = run or new_run_dir(spark, "stream_topic_archive")
    records, archive = staged_records(spark, tables_dir, run), f"{run}/topic_archive"
    _run(spark, run, (records.select(*MESSAGE_SCHEMA.fieldNames()), sinks.archive_sink(archive, ARCHIVE_DDL),
                 f"{run}/checkpoint", "append"), more=more)
    stored = read_stored(spark, archive, ARCHIVE_DDL)
    missing_offsets(stored).write.mode("overwrite").parquet(f"{run}/missing_offsets")
    return stored


def archive_replay_stream(spark: SparkSession, tables_dir: str, glob: str = "*.csv.gz", base_time: int = 1777874400,
                          run: str | None = None) -> DataFrame:
    """Replay the whole trace archive through the moving-average stream.

    Every parsed row of every tick becomes one JSON message, one tick a second;
    rejected lines go to ``rejected``.  A last message, ten minutes on, closes the
    trace's windows; its own stay open, so it leaves no row."""
    run = run or new_run_dir(spark, "archive_replay_stream")
    lines = trace_file_scan(spark, tables_dir, glob)
    trace_rejects(lines).write.mode("overwrite").parquet(f"{run}/rejected")
    events = reliable_checkpoint(rebase_time(with_tick_index(parse_trace(lines)), base_time).select(*WIRE_COLUMNS))
    end = events.agg((F.max("event_time") + F.expr("INTERVAL 10 MINUTES")).alias("event_time")).select(
        "event_time", F.lit("end of trace").alias("vm_id"), *[F.lit(None).cast("double").alias(m) for m in MEASURES])
    messages = events.unionByName(end.where("event_time IS NOT NULL")).select(
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.col("event_time").alias("broker_time"), encode_reading(*WIRE_COLUMNS).cast("binary").alias("value"))
    replay.stage_replay(spark, messages, f"{run}/source")
    readings = queries.watermarked_readings(replay.replay_stream(spark, f"{run}/source"))
    table = f"{run}/vm_cpu_aggregates"
    _run(spark, run, (queries.moving_average_stream(readings), sinks.day_table_sink(table, "window_start"),
                 f"{run}/checkpoint", "append"))
    return read_stored(spark, table, AGGREGATES_DDL)


def stream_all_queries(spark: SparkSession, tables_dir: str, run: str | None = None, more: bool = False) -> DataFrame:
    """Run the moving-average, pair-join and hold queries together on one
    message stream until the data ends or any of them fails; returns the
    row count of each table written."""
    run = run or new_run_dir(spark, "stream_all_queries")
    records = staged_records(spark, tables_dir, run)
    messages = replay.largest_slice(spark, f"{run}/source")
    with queries.checkpoint_files(spark, run):
        with queries.closing_batches(spark, not more), queries.state_partitions(spark, messages):
            running = queries.start_pipeline(records, f"{run}/tables", f"{run}/checkpoints")
        queries.run_to_end(*running)
    counts = [read_stored(spark, f"{run}/tables/{name}", schema)
              .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
              for name, schema in (("vm_cpu_aggregates", AGGREGATES_DDL), ("vm_cpu_correlations", PAIRS_DDL),
                                   ("vm_metrics_held", HELD_DDL))]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def stream_restart(spark: SparkSession, tables_dir: str, segments: int = 3) -> DataFrame:
    """The moving-average stream, stopped and restarted from its checkpoint.

    The messages arrive in ``segments`` parts; after each part the query
    stops and the next part restarts it from the checkpoint.  The table ends
    equal to an uninterrupted run.
    """
    from fleetscope.streaming.replay import arrival_slice

    run = new_run_dir(spark, "stream_restart")
    messages = read_messages(spark, tables_dir).withColumn("_slice", arrival_slice())
    # The arrival minutes are few (one per minute of data), so their list is small.
    slices = sorted(r[0] for r in messages.select("_slice").distinct().collect())
    bounds = [slices[len(slices) * i // segments] for i in range(segments)] + [slices[-1] + 1]
    table, source = f"{run}/vm_cpu_aggregates", f"{run}/source"
    for part, (lo, hi) in enumerate(zip(bounds, bounds[1:]), 1):
        replay.stage_replay(spark, messages.where((F.col("_slice") >= lo) & (F.col("_slice") < hi))
                            .drop("_slice"), source)
        readings = queries.watermarked_readings(replay.replay_stream(spark, source))
        _run(spark, run, (queries.moving_average_stream(readings), sinks.day_table_sink(table, "window_start"),
                     f"{run}/checkpoint", "append"), more=part < segments)
    return read_stored(spark, table, AGGREGATES_DDL)
