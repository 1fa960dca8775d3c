"""Stored tables: reruns replace their days, range reads prune days."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleetscope.plans import readings, storage, trace
from fleetscope.sinks.tables import with_day, write_partitioned
from fleetscope.schemas import MESSAGE_SCHEMA
from fleetscope.sources.tables import read_stored, read_time_range


def test_aggregates_table_rerun_replaces_days(spark, sf001):
    path = f"{tempfile.mkdtemp(prefix='agg-table-')}/vm_cpu_aggregates"
    first = storage.aggregates_table_write(spark, sf001, path).count()
    second = storage.aggregates_table_write(spark, sf001, path)
    assert second.count() == first == readings.moving_average(spark, sf001).count()
    assert second.groupBy("window_start", "vm_id").count().where("count > 1").count() == 0
    assert second.where(F.col("day") != F.to_date("window_start")).count() == 0


def test_other_days_are_untouched(spark):
    path = f"{tempfile.mkdtemp(prefix='days-')}/t"
    schema = "window_start timestamp, vm_id string, avg_cpu double"
    d1, d2 = dt.datetime(2024, 1, 1, 1), dt.datetime(2024, 1, 2, 1)
    write_partitioned(with_day(spark.createDataFrame([(d1, "a", 1.0), (d2, "a", 2.0)], schema),
                               "window_start"), path, ("day",))
    write_partitioned(with_day(spark.createDataFrame([(d2, "b", 3.0)], schema), "window_start"),
                      path, ("day",))
    got = sorted((r.vm_id, r.avg_cpu) for r in spark.read.parquet(path).collect())
    assert got == [("a", 1.0), ("b", 3.0)]


def test_range_read_prunes_partitions(spark):
    path = f"{tempfile.mkdtemp(prefix='range-')}/t"
    schema = "window_start timestamp, vm_id string, avg_cpu double"
    rows = [(dt.datetime(2024, 1, d, 12), "a", float(d)) for d in range(1, 6)]
    write_partitioned(with_day(spark.createDataFrame(rows, schema), "window_start"), path, ("day",))
    df = read_time_range(spark, path, dt.datetime(2024, 1, 2, 12), dt.datetime(2024, 1, 4, 0))
    assert sorted(r.avg_cpu for r in df.collect()) == [2.0, 3.0]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "(day#" in filters and ">= 2024-01-02" in filters and "<= 2024-01-04" in filters, filters


def test_raw_landing_matches_quality_report(spark, sf001):
    landed = storage.raw_landing(spark, sf001).count()
    quality = {r.reason: r.messages for r in readings.message_quality_report(spark, sf001).collect()}
    assert landed == quality["ok"]


def test_event_roundtrip_and_publish(spark, sf001):
    raw = readings.raw_readings(spark, sf001)
    expected = raw.select(
        F.timestamp_seconds(F.floor(F.unix_micros("event_time") / 1_000_000)).alias("event_time"),
        "vm_id", *[F.round(c, 4).alias(c) for c in ("min_cpu", "max_cpu", "avg_cpu")])
    for got in (storage.event_roundtrip(spark, sf001), storage.events_publish(spark, sf001)):
        assert got.count() == raw.count()
        assert got.exceptAll(expected).count() == 0


def test_trace_to_table_rerun_overwrites(spark, sf001):
    path = f"{tempfile.mkdtemp(prefix='trace-table-')}/cpu_trace"
    storage.trace_to_table(spark, sf001, path)
    again = storage.trace_to_table(spark, sf001, path)
    assert again.count() == trace.trace_parse(spark, sf001).count()
    assert spark.read.parquet(f"{path}_rejected").count() == trace.trace_rejects(spark, sf001).count()


def test_checked_outputs_split(spark, sf0001):
    checked = storage.pairs_check(spark, sf0001)
    assert checked.count() == readings.pair_join(spark, sf0001).count()
    assert checked.where("valid = (reason is null)").count() == checked.count()


def test_trace_replay_samples_and_publishes(spark, sf001):
    events = storage.trace_replay(spark, sf001, n_ticks=10, per_tick=5)
    counts = {r.tick_index: r["count"] for r in events.groupBy("tick_index").count().collect()}
    assert sorted(counts) == list(range(10)) and set(counts.values()) == {5}
    assert events.agg(F.min("event_time")).first()[0] == 1777874400


def test_days_are_utc_in_any_session_time_zone(spark):
    from fleetscope.operators.fleet import vm_daily_rollup

    t = dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(t, "v", 1.0, 2.0, 1.5)],
                               "event_time timestamp, vm_id string, min_cpu double, max_cpu double, avg_cpu double")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        day = vm_daily_rollup(df).first().day
        stored = with_day(df, "event_time").first().day
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert day == stored == dt.date(2024, 1, 1)


def test_text_bounds_are_utc(spark):
    from fleetscope.functions.timecols import to_utc_datetime, utc_hour

    assert to_utc_datetime("2024-01-02T03:04:05") == dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
    assert to_utc_datetime(dt.date(2024, 1, 2)).hour == 0
    path = f"{tempfile.mkdtemp(prefix='bounds-')}/t"
    rows = [(dt.datetime(2024, 1, 1, h, tzinfo=dt.timezone.utc), "a", float(h)) for h in (22, 23)]
    df = spark.createDataFrame(rows, "window_start timestamp, vm_id string, avg_cpu double")
    write_partitioned(with_day(df, "window_start"), path, ("day",))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r.avg_cpu for r in read_time_range(spark, path, "2024-01-01T22:30:00").collect()]
        hours = sorted(r.h for r in df.select(utc_hour("window_start").alias("h")).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [23.0] and hours == [22, 23]


def _land(spark, folder, payloads):
    """Land made-up payloads as the whole topic of ``folder``."""
    arrival = dt.datetime(2026, 5, 4, 6, 0)
    rows = [(0, i, arrival, bytearray(p.encode())) for i, p in enumerate(payloads)]
    tables = tempfile.mkdtemp(prefix="landing-test-")
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{tables}/telemetry_messages.parquet")
    return storage.raw_landing(spark, tables, f"{folder}/raw").count()


def test_landing_reruns_replace_both_tables(spark):
    folder = tempfile.mkdtemp(prefix="landing-test-")
    good = '{"event_time": 1777874400, "vm_id": "a", "avg_cpu": 2.0}'
    quarantine = "partition int, offset bigint, reason string"
    assert _land(spark, folder, ["ping"]) == 0
    assert read_stored(spark, f"{folder}/raw_quarantine", quarantine).count() == 1
    assert _land(spark, folder, [good, good]) == 2
    assert read_stored(spark, f"{folder}/raw_quarantine", quarantine).count() == 0
    assert _land(spark, folder, ["ping"]) == 0


def test_dashboard_panels_come_from_tables_built_once(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="dashboard-test-")
    first = readings.raw_readings(spark, sf0001).agg(F.min("event_time")).first()[0].replace(tzinfo=dt.timezone.utc)
    start, end = first + dt.timedelta(minutes=2), first + dt.timedelta(minutes=20)
    storage.dashboard_refresh(spark, sf0001, folder=folder)
    files = {p: p.stat().st_mtime_ns for p in Path(folder).rglob("*")}
    panels = storage.dashboard_refresh(spark, sf0001, start, end, "60 seconds", folder=folder).collect()
    assert files == {p: p.stat().st_mtime_ns for p in Path(folder).rglob("*")}
    for name in ("average_series", "pair_series", "held_series", "throughput_series"):
        expected = getattr(readings, name)(spark, sf0001, start, end, "60 seconds").collect()
        got = {(r.time, r.metric): r.value for r in panels if r.panel == name}
        assert got and got == pytest.approx({(r.time, r.metric): r.value for r in expected}, nan_ok=True)
    for name in ("top_keys", "key_summary"):
        expected = [(r.rank, r.vm_id) for r in getattr(readings, name)(spark, sf0001, start).collect()]
        assert sorted((r.rank, r.metric) for r in panels if r.panel == name) == sorted(expected)
