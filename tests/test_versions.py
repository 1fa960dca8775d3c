"""Stored stream tables: merging, expiry, corrections, changed rows, archives and forecasts."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from fleetscope.operators.windows import moving_average
from fleetscope.plans import streams, trace
from fleetscope.sinks import versions
from fleetscope.sources.messages import read_messages
from fleetscope.streaming import sinks
from test_streaming import _messages, _same, _topic

SCHEMA = "window_start timestamp, vm_id string, n bigint"
KEY = ("window_start", "vm_id")
START = dt.datetime(2024, 1, 1)


def _write(spark, path, batch_id, *rows):
    """Rows are (day after the start, vm, n)."""
    batch = spark.createDataFrame([(START + dt.timedelta(day), vm, n) for day, vm, n in rows], SCHEMA)
    sinks.day_table_sink(path, "window_start")(batch, batch_id)


def _rows(spark, path, key=()):
    return sorted(((r.window_start - START).days, r.vm_id, r.n)
                  for r in versions.read_versioned(spark, path, SCHEMA, key).collect())


def _maintain(spark, path, days=30, **more):
    versions.maintain(spark, path, SCHEMA, "window_start", dt.timedelta(days), **more)


def test_maintenance_keeps_each_row_once_at_any_stop(spark, monkeypatch):
    path = f"{tempfile.mkdtemp(prefix='versions-')}/t"
    _maintain(spark, path)
    for batch_id, rows in enumerate([[(0, "a", 1), (5, "b", 2)], [(5, "a", 3)], [(5, "a", 3), (6, "c", 4)]]):
        _write(spark, path, batch_id, *rows)
    everything = [(0, "a", 1), (5, "a", 3), (5, "a", 3), (5, "b", 2), (6, "c", 4)]
    write = versions.write_partitioned

    def interrupted(*args):
        write(*args)
        raise OSError("stopped before the new version counts")

    monkeypatch.setattr(versions, "write_partitioned", interrupted)
    with pytest.raises(OSError):
        _maintain(spark, path, ended=True)
    assert _rows(spark, path) == everything
    monkeypatch.setattr(versions, "write_partitioned", write)

    # The last batch may still be repeated, so it isn't merged yet.
    _maintain(spark, path)
    _write(spark, path, 2, (5, "a", 3), (6, "c", 5))
    assert _rows(spark, path) == everything[:-1] + [(6, "c", 5)]
    _maintain(spark, path, days=5, ended=True)
    kept = everything[1:-1] + [(6, "c", 5)]
    number = versions.current_version(spark, path).number
    _maintain(spark, path, days=5, ended=True)
    assert _rows(spark, path) == kept and versions.current_version(spark, path).number == number
    assert versions.replaced_paths(spark, path).count() == 5
    merged = spark.read.parquet(f"{path}_merged").where(F.col("version") == number)
    assert merged.select("day", F.input_file_name()).distinct().count() == merged.select("day").distinct().count()

    _write(spark, path, 3, (6, "d", 6), (0, "late", 7))
    assert _rows(spark, path) == kept + [(6, "d", 6)]


def test_latest_row_of_a_key_counts_also_after_merging_and_correcting(spark):
    path = f"{tempfile.mkdtemp(prefix='versions-')}/t"
    _write(spark, path, 0, (0, "a", 1), (0, "b", 2))
    for _ in range(2):
        _write(spark, path, 1, (0, "a", 5), (1, "a", 3))
        assert _rows(spark, path, KEY) == [(0, "a", 5), (0, "b", 2), (1, "a", 3)]
    _maintain(spark, path, key=KEY, ended=True)
    assert _rows(spark, path) == [(0, "a", 5), (0, "b", 2), (1, "a", 3)]
    corrected = spark.createDataFrame([(START, "b", 9), (START, "c", 8)], SCHEMA)
    for _ in range(2):
        versions.correct_rows(spark, path, SCHEMA, corrected, KEY, "window_start")
        assert _rows(spark, path) == [(0, "a", 5), (0, "b", 9), (0, "c", 8), (1, "a", 3)]


def test_archive_can_be_replayed(spark):
    run = tempfile.mkdtemp(prefix="archive-")
    batches = [[(1, "a", 1.0)], [(100, "a", 2.0), (100, "b", 2.5)], [(200, "a", 3.0)]]
    streams.stream_topic_archive(spark, _topic(spark, _messages(spark, batches[:2])), run)
    topic = _messages(spark, batches)
    archive = streams.stream_topic_archive(spark, _topic(spark, topic), run)
    assert sorted(archive.drop("day").select(*topic.columns).collect()) == sorted(topic.collect())


def test_repair_equals_averages_over_all_messages(spark):
    run = tempfile.mkdtemp(prefix="repair-")
    batches = [[(1, "a", 10), (5, "b", 20)], [(300, "a", 40)], [(301, "a", 50)], [(2, "a", 99), (65, "c", 60)],
               [(1000, "z", 0)]]
    messages = _messages(spark, batches)
    tables = _topic(spark, messages)
    listed = streams.aggregates_repair(spark, tables, run)
    assert sorted((r.vm_id, r.record_count, r.missed) for r in listed.collect()) == [("a", 2, 1)] * 3 + [("c", 1, 1)] * 3
    readings = streams.decode.readings_from_messages(messages)
    complete = moving_average(readings).where(F.col("window_end") <= F.lit(START + dt.timedelta(seconds=970)))
    _same(streams.stream_moving_average(spark, tables, run), complete)
    assert streams.aggregates_repair(spark, tables, run).isEmpty()


def test_archive_replay_equals_averages_over_the_trace(spark, sf0001):
    parsed = trace.ops.parse_trace(trace.trace_file_scan(spark, sf0001))
    events = trace.ops.rebase_time(trace.ops.with_tick_index(parsed), 1777874400)
    _same(streams.archive_replay_stream(spark, sf0001), moving_average(events))


def test_forecast_beats_holding_and_reuses_its_model(spark, sf001):
    path = f"{tempfile.mkdtemp(prefix='forecast-')}/model"
    rows = trace.cpu_forecast(spark, sf001, path).cache()
    errors = rows.agg(F.avg(F.abs(F.col("predicted") - F.col("actual"))), F.avg(F.abs(F.col("held") - F.col("actual"))),
                      F.count_if(F.col("predicted").isNull() | F.isnan("predicted")), F.count("*")).first()
    assert errors[0] < errors[1] and errors[2] == 0 and errors[3] > 0
    assert sorted(trace.cpu_forecast(spark, sf001, path).collect()) == sorted(rows.collect())
