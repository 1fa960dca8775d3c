"""Jobs that store results: checked tables, landings, publishing, refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.config import new_run_dir, reliable_checkpoint
from fleetscope.functions.codec import encode_reading
from fleetscope.functions.timecols import utc_day
from fleetscope.operators import checks, decode, reports
from fleetscope.operators import trace as trace_ops
from fleetscope.plans import readings as R
from fleetscope.plans import trace as T
from fleetscope.schemas import AGGREGATES, HELD, PAIRS, READINGS_DDL, TableSpec
from fleetscope.sinks.events import publish_events, read_published
from fleetscope.sinks.tables import is_complete, replace_table, with_day, write_checked, write_partitioned
from fleetscope.sources.messages import read_messages
from fleetscope.sources.tables import read_stored, read_time_range

WIRE_COLUMNS = ("event_time", "vm_id", "min_cpu", "max_cpu", "avg_cpu")
AGGREGATE_COLUMNS = ("window_start", "window_end", "vm_id", "avg_cpu", "max_cpu",
                     "min_cpu", "record_count")


def _checked_job(spark: SparkSession, rows: DataFrame, spec: TableSpec, job: str) -> DataFrame:
    """Check ``rows`` against ``spec``, write valid rows and rejects to two
    outputs, and return both read back with their verdicts."""
    out = new_run_dir(spark, job)
    checked = checks.check_table(rows, spec)
    write_checked(checked, f"{out}/valid", f"{out}/rejected")
    valid = spark.read.parquet(f"{out}/valid").withColumn("valid", F.lit(True)) \
        .withColumn("reason", F.lit(None).cast("string"))
    rejected = spark.read.parquet(f"{out}/rejected").withColumn("valid", F.lit(False))
    return valid.unionByName(rejected).select(*checked.columns)


def aggregates_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moving averages over all decoded messages, checked against the
    aggregates table's NOT NULL, id-length and key rules."""
    from fleetscope.operators.windows import moving_average

    rows = moving_average(R.timed_message_readings(spark, tables_dir))
    return _checked_job(spark, rows, AGGREGATES, "aggregates_check")


def held_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample-and-hold rows over all decoded messages, checked against the
    held table's rules."""
    from fleetscope.operators.windows import sample_hold

    rows = sample_hold(R.timed_message_readings(spark, tables_dir))
    return _checked_job(spark, rows, HELD, "held_check")


def pairs_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair-join rows checked against the pairs table's key and NOT NULL rules."""
    return _checked_job(spark, R.pair_join(spark, tables_dir), PAIRS, "pairs_check")


def store_aggregates(spark: SparkSession, aggregates: DataFrame, path: str) -> None:
    """Check moving-average rows and store the valid ones partitioned by day
    of ``window_start`` (rerun days are replaced); rejects go to
    ``path + '_rejected'``."""
    checked = with_day(checks.check_table(aggregates, AGGREGATES), "window_start")
    write_checked(checked, path, f"{path}_rejected", partition_by=("day",))


def aggregates_table_write(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Store the moving averages of the raw readings in a day-partitioned
    table and return the table read back."""
    path = path or f"{new_run_dir(spark, 'aggregates_table')}/vm_cpu_aggregates"
    store_aggregates(spark, R.moving_average(spark, tables_dir), path)
    return spark.read.parquet(path).select("day", *AGGREGATE_COLUMNS)


def stored_range_read(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """A time range of the stored moving averages, reading only the day
    partitions that overlap it (no bounds: the whole table)."""
    path = f"{new_run_dir(spark, 'aggregates_table')}/vm_cpu_aggregates"
    store_aggregates(spark, R.moving_average(spark, tables_dir), path)
    return read_time_range(spark, path, start, end).select("day", *AGGREGATE_COLUMNS)


def raw_landing(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Land every storable decoded message in the day-partitioned raw table;
    rejected messages go to a quarantine, by topic partition, with their
    reason.  The job reads the whole topic, so a rerun replaces both tables
    whole, also when one of them is then empty.  Returns the landed table
    read back."""
    path = path or f"{new_run_dir(spark, 'raw_landing')}/vm_raw_telemetry"
    classified = decode.classify_messages(read_messages(spark, tables_dir),
                                          keep=("partition", "offset", "value"))
    checked = classified.persist()
    try:
        valid = checked.where(F.col("reason").isNull()).select(utc_day("event_time").alias("day"), *WIRE_COLUMNS)
        replace_table(valid, path, ("day",))
        rejects = checked.where(F.col("reason").isNotNull()).withColumn("value", F.col("value").cast("string"))
        replace_table(rejects, f"{path}_quarantine", ("partition",))
    finally:
        checked.unpersist()
    return read_stored(spark, path, READINGS_DDL)


def encoded_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw readings encoded as wire JSON, one ``value`` per row."""
    raw = R.raw_readings(spark, tables_dir)
    return raw.select(encode_reading(*WIRE_COLUMNS).alias("value"))


def decoded_payloads(payloads: DataFrame) -> DataFrame:
    """Decode JSON ``value`` rows as the readings decoder does."""
    return decode.readings_from_messages(payloads, keep=()).select(*WIRE_COLUMNS)


def event_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode the raw readings as wire JSON and decode them again."""
    return decoded_payloads(encoded_raw(spark, tables_dir))


def events_publish(spark: SparkSession, tables_dir: str, target: str | None = None,
                   kafka_servers: str | None = None) -> DataFrame:
    """Publish the raw readings as unkeyed gzip JSON messages and return the
    published messages decoded.  Without Kafka the target is a folder."""
    if kafka_servers and not target:
        raise ValueError("a topic name is needed with kafka_servers")
    target = target or f"{new_run_dir(spark, 'events_publish')}/messages"
    publish_events(encoded_raw(spark, tables_dir), target, kafka_servers=kafka_servers)
    if kafka_servers:
        return decoded_payloads(
            spark.read.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
            .option("subscribe", target).load())
    return decoded_payloads(read_published(spark, target))


def trace_to_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Convert the whole trace once into a typed table partitioned by trace
    day (``timestamp div 86400``), quarantining rejected lines by file; a
    rerun replaces the days and files it writes.  Returns the table read
    back."""
    path = path or f"{new_run_dir(spark, 'trace_table')}/cpu_trace"
    lines = T.trace_scan(spark, tables_dir)
    indexed = trace_ops.with_tick_index(trace_ops.parse_trace(lines))
    table = indexed.select(*T.INDEXED_COLUMNS,
                           F.floor(F.col("timestamp") / F.lit(86400)).cast("long").alias("trace_day"))
    write_partitioned(table, path, ("trace_day",))
    write_partitioned(trace_ops.trace_rejects(lines), f"{path}_rejected", ("file_name",))
    return spark.read.parquet(path).select(*T.INDEXED_COLUMNS)


def trace_replay(spark: SparkSession, tables_dir: str, n_ticks: int = 1500, per_tick: int = 50,
                 seed: int = 0, base_time: int = 1777874400, step: int = 1,
                 target: str | None = None, kafka_servers: str | None = None) -> DataFrame:
    """Turn the trace into a replayable event stream: parse, number ticks,
    keep the first ``n_ticks``, sample ``per_tick`` rows per tick, rebase
    time and publish each sampled row as one unkeyed gzip JSON message.
    Non-numeric lines go to a quarantine.  Returns the sampled rows."""
    out = new_run_dir(spark, "trace_replay")
    lines = T.trace_scan(spark, tables_dir)
    trace_ops.trace_rejects(lines).write.mode("overwrite").parquet(f"{out}/rejected")
    indexed = trace_ops.with_tick_index(trace_ops.parse_trace(lines))
    events = T.replay_events(indexed, n_ticks, per_tick, seed, base_time, step)
    events = reliable_checkpoint(events)
    payload = F.to_json(F.struct("event_time", "vm_id", "min_cpu", "max_cpu", "avg_cpu"),
                        {"ignoreNullFields": "false"})
    publish_events(events.select(payload.alias("value")), target or f"{out}/messages",
                   kafka_servers=kafka_servers)
    return events


def dashboard_tables(spark: SparkSession, tables_dir: str, folder: str) -> dict[str, str]:
    """Paths of the three result tables below ``folder``; builds those that are missing."""
    paths = {name: f"{folder}/{name}" for name in ("aggregates", "pairs", "held")}
    if not is_complete(spark, paths["aggregates"]):
        checked = checks.check_table(R.moving_average(spark, tables_dir), AGGREGATES)
        valid = checked.where("valid").drop("valid", "reason")
        replace_table(with_day(valid, "window_start"), paths["aggregates"], ("day",))
    if not is_complete(spark, paths["pairs"]):
        replace_table(with_day(R.pair_join(spark, tables_dir), "window_start"), paths["pairs"], ("day",))
    if not is_complete(spark, paths["held"]):
        replace_table(with_day(R.sample_hold(spark, tables_dir), "window_start"), paths["held"], ("day",))
    return paths


def dashboard_refresh(spark: SparkSession, tables_dir: str, start=None, end=None,
                      bucket="10 seconds", k: int = 10, folder: str | None = None) -> DataFrame:
    """Answer the six dashboard panels for one time range in one run.

    Each panel reads only the days of the range from the result tables stored
    in ``folder``.  The first refresh builds them; later ones write nothing.
    Without a folder they are built in a fresh one.  Returns one long table:
    ``panel, time, metric, value, rank, total_records``.
    """
    paths = dashboard_tables(spark, tables_dir, folder or new_run_dir(spark, "dashboard"))
    aggregates = read_time_range(spark, paths["aggregates"], start, end)
    pairs = read_time_range(spark, paths["pairs"], start, end)
    held = read_time_range(spark, paths["held"], start, end)
    since = read_time_range(spark, paths["aggregates"], start, None)

    def series(name: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(name).alias("panel"), "time", "metric",
                         F.col("value").cast("double").alias("value"),
                         F.lit(None).cast("int").alias("rank"),
                         F.lit(None).cast("long").alias("total_records"))

    def ranking(name: str, df: DataFrame) -> DataFrame:
        total = F.col("total_records") if "total_records" in df.columns else F.lit(None).cast("long")
        return df.select(F.lit(name).alias("panel"), F.lit(None).cast("timestamp").alias("time"),
                         F.col("vm_id").alias("metric"), F.col("avg_cpu").alias("value"),
                         "rank", total.alias("total_records"))

    panels = [
        series("average_series", reports.average_series(aggregates, start, end, bucket)),
        series("pair_series", reports.pair_series(pairs, start, end, bucket)),
        series("held_series", reports.held_series(held, start, end, bucket)),
        series("throughput_series", reports.throughput_series(aggregates, start, end, bucket)),
        ranking("top_keys", reports.top_keys(since, start, k)),
        ranking("key_summary", reports.key_summary(since, start, k)),
    ]
    result = panels[0]
    for panel in panels[1:]:
        result = result.unionByName(panel)
    return result

