"""Stream jobs: late rows, emission, restarts, replays and stream = model."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
import time

import pytest
from pyspark.sql import functions as F

import stream_model
from fleetscope.plans import storage, streams
from fleetscope.schemas import MESSAGE_SCHEMA
from fleetscope.sources.messages import read_messages
from fleetscope.streaming import queries, replay, sinks

BASE = 1704067200


def _messages(spark, batches):
    """One arrival minute per batch; readings are (seconds after BASE, vm, cpu)."""
    rows, offset = [], 0
    for i, batch in enumerate(batches):
        for t, vm, cpu in batch:
            payload = json.dumps({"event_time": BASE + t, "vm_id": vm, "min_cpu": cpu,
                                  "max_cpu": cpu, "avg_cpu": cpu}).encode()
            rows.append((0, offset, dt.datetime(2024, 1, 1, 0, i, 30), bytearray(payload)))
            offset += 1
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _secs(ts):
    return int(ts.replace(tzinfo=dt.timezone.utc).timestamp()) - BASE


#: Once 200 has come, windows up to 170 are closed.  150 and 152 come in the very next batch, in which rows
#: are still dropped by the mark before; 151 comes a batch later and is late.
BETWEEN_MARKS = [[(100, "a1", 10), (100, "a2", 5)], [(200, "a2", 20)], [(150, "a1", 30), (152, "a2", 40)],
                 [(151, "a1", 70), (151, "a2", 80)], [(1000, "z", 0)]]


def test_late_rows_between_the_marks_equal_the_model(spark):
    tables = _topic(spark, _messages(spark, BETWEEN_MARKS + [[(980, "a1", 1), (900, "a2", 2)], [(850, "a1", 3)]]))
    messages = read_messages(spark, tables)
    _same(streams.stream_moving_average(spark, tables), stream_model.stream_moving_average(messages))
    _same(streams.stream_pair_join(spark, tables), stream_model.stream_pair_join(messages), ())
    late = [(_secs(r.event_time), _secs(r.watermark)) for r in streams.stream_late_rows(spark, tables).collect()]
    assert late == [(850, 970)]


def test_stops_between_the_marks_change_nothing(spark):
    tables = _topic(spark, _messages(spark, BETWEEN_MARKS))
    expected = stream_model.stream_moving_average(read_messages(spark, tables))
    _same(streams.stream_restart(spark, tables, segments=5), expected)
    run = tempfile.mkdtemp(prefix="resume-test-")
    streams.stream_moving_average(spark, _topic(spark, _messages(spark, BETWEEN_MARKS[:2])), run, more=True)
    _same(streams.stream_moving_average(spark, tables, run), expected)


def _same(got, expected, float_cols=("avg_cpu",)):
    cols = [c for c in expected.columns if c not in float_cols]
    got = got.select(*expected.columns)
    assert got.count() == expected.count()
    assert got.select(*cols).exceptAll(expected.select(*cols)).count() == 0
    for c in float_cols:
        if c in expected.columns:
            key = [k for k in expected.columns if k not in float_cols and not k.startswith(("max_", "min_"))]
            joined = got.alias("g").join(expected.alias("e"), key)
            bad = joined.where(~F.equal_null(F.col(f"g.{c}"), F.col(f"e.{c}"))
                               & ~(F.abs(F.col(f"g.{c}") - F.col(f"e.{c}")) < 1e-9))
            assert bad.count() == 0


def test_streams_equal_batch_model(spark, sf0001):
    messages = read_messages(spark, sf0001)
    _same(streams.stream_moving_average(spark, sf0001), stream_model.stream_moving_average(messages))
    _same(streams.stream_sample_hold(spark, sf0001), stream_model.stream_sample_hold(messages))
    _same(streams.stream_pair_join(spark, sf0001), stream_model.stream_pair_join(messages), ())


def test_restarts_write_each_batch_once_and_equal_one_run(spark, sf0001, monkeypatch):
    written, table_sink = [], sinks.day_table_sink

    def recorded(*args):
        write = table_sink(*args)

        def sink(batch, batch_id):
            written.append(batch_id)
            write(batch, batch_id)
        return sink

    monkeypatch.setattr(sinks, "day_table_sink", recorded)
    got = streams.stream_restart(spark, sf0001, segments=3)
    assert written == list(range(len(written)))
    _same(got, stream_model.stream_moving_average(read_messages(spark, sf0001)))


def test_restart_with_interrupted_write_equals_one_run(spark, sf0001):
    """The first batch after a restart fails half-way through its write and is replayed."""
    run = tempfile.mkdtemp(prefix="stream-test-")
    messages = read_messages(spark, sf0001).withColumn("_slice", replay.arrival_slice())
    slices = sorted(r[0] for r in messages.select("_slice").distinct().collect())
    later = F.col("_slice") >= slices[len(slices) // 3]
    plain = sinks.day_table_sink(f"{run}/agg", "window_start")

    def interrupted(batch, batch_id):
        plain(batch.where(F.xxhash64("vm_id") % 2 == 0), batch_id)
        raise RuntimeError(f"write of micro-batch {batch_id} interrupted")

    def go_on(sink, more=False):
        readings = queries.watermarked_readings(replay.replay_stream(spark, f"{run}/source"))
        with queries.closing_batches(spark, not more):
            query = queries.start(queries.moving_average_stream(readings), sink, f"{run}/checkpoint")
        queries.run_to_end(query)

    replay.stage_replay(spark, messages.where(~later).drop("_slice"), f"{run}/source")
    go_on(plain, more=True)
    replay.stage_replay(spark, messages.where(later).drop("_slice"), f"{run}/source")
    with pytest.raises(Exception, match="interrupted"):
        go_on(interrupted)
    go_on(plain)
    _same(spark.read.parquet(f"{run}/agg"), stream_model.stream_moving_average(messages.drop("_slice")))


def test_late_rows_report(spark, sf0001):
    messages = read_messages(spark, sf0001)
    rows, _ = stream_model.readings_with_watermark(messages)
    last_end = F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / 20) * 20 + 60)
    expected = (rows.where(F.col("event_time").isNotNull() & F.col("watermark").isNotNull()
                           & (last_end <= F.col("watermark")))
                .select("partition", "offset", "event_time", "vm_id", "watermark"))
    got = streams.stream_late_rows(spark, sf0001)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_raw_landing_stream_equals_batch(spark, sf0001):
    stream = streams.stream_raw_landing(spark, sf0001)
    batch = storage.raw_landing(spark, sf0001)
    assert stream.count() == batch.count()
    assert stream.exceptAll(batch).count() == 0


def test_failing_sink_stops_the_query(spark):
    folder = tempfile.mkdtemp(prefix="fail-test-")
    messages = _messages(spark, [[(1, "a", 1.0)], [(100, "a", 2.0)]])
    replay.stage_replay(spark, messages, f"{folder}/source")
    readings = queries.watermarked_readings(replay.replay_stream(spark, f"{folder}/source"))

    def broken(batch, batch_id):
        raise OSError("sink unavailable")

    query = queries.start(readings, broken, f"{folder}/cp")
    with pytest.raises(Exception, match="sink unavailable"):
        queries.run_to_end(query)


def test_keyed_pairs_stream_equals_model(spark, sf0001):
    messages = read_messages(spark, sf0001)
    got = streams.stream_pair_join_keyed(spark, sf0001)
    _same(got, stream_model.stream_keyed_pairs(messages), ("cpu_a", "cpu_b"))
    keys = got.groupBy("window_start", "vm_id_a", "vm_id_b").count()
    assert keys.where("count > 1").count() == 0


def test_upsert_holds_open_windows_once(spark, sf0001):
    messages = read_messages(spark, sf0001)
    got = streams.aggregates_upsert(spark, sf0001)
    _same(got, stream_model.stream_window_additions(messages, final_only=False))


def test_streams_equal_model_on_odd_rows(spark, data_root):
    odd = str(data_root / "odd")
    messages = read_messages(spark, odd)
    _same(streams.stream_moving_average(spark, odd), stream_model.stream_moving_average(messages))
    _same(streams.stream_pair_join(spark, odd), stream_model.stream_pair_join(messages), ())


def test_fleet_load_stream_equals_model(spark, sf0001):
    messages = read_messages(spark, sf0001)
    _same(streams.stream_fleet_load(spark, sf0001), stream_model.stream_fleet_load(messages),
          ("fleet_cpu",))


def test_all_queries_write_three_tables(spark, sf0001):
    messages = read_messages(spark, sf0001)
    got = {r.table_name: r.rows for r in streams.stream_all_queries(spark, sf0001).collect()}
    assert got == {
        "vm_cpu_aggregates": stream_model.stream_moving_average(messages).count(),
        "vm_cpu_correlations": stream_model.stream_pair_join(messages).count(),
        "vm_metrics_held": stream_model.stream_sample_hold(messages).count(),
    }


def test_message_quality_stream_equals_closed_minutes(spark, sf0001):
    from fleetscope.operators.decode import classify_messages

    messages = read_messages(spark, sf0001)
    last_arrival = messages.agg(F.max("broker_time")).first()[0]
    closed = last_arrival - dt.timedelta(seconds=30)
    expected = (classify_messages(messages, keep=("broker_time",))
                .withColumn("minute", F.date_trunc("minute", "broker_time"))
                .where(F.col("minute") + F.expr("INTERVAL 60 SECONDS") <= F.lit(closed))
                .groupBy("minute", F.coalesce("reason", F.lit("ok")).alias("reason"))
                .agg(F.count(F.lit(1)).alias("messages")))
    got = streams.stream_message_quality(spark, sf0001)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def _topic(spark, messages):
    tables = tempfile.mkdtemp(prefix="topic-test-")
    messages.write.parquet(f"{tables}/telemetry_messages.parquet")
    return tables


def test_second_run_adds_only_new_messages(spark):
    run = tempfile.mkdtemp(prefix="resume-test-")
    batches = [[(1, "a", 1.0)], [(100, "a", 2.0)], [(200, "a", 3.0)], [(300, "a", 4.0)]]
    first = streams.stream_moving_average(spark, _topic(spark, _messages(spark, batches[:2])), run).collect()
    tables = _topic(spark, _messages(spark, batches))
    both = streams.stream_moving_average(spark, tables, run).collect()
    again = streams.stream_moving_average(spark, tables, run).collect()
    whole = streams.stream_moving_average(spark, tables).collect()
    assert 0 < len(first) < len(both)
    assert sorted(map(str, both)) == sorted(map(str, again)) == sorted(map(str, whole))


def test_streams_without_results_give_empty_tables(spark):
    tables = _topic(spark, _messages(spark, [[(1, "a", 1.0)], [(100, "b", 2.0)]]))
    for job in (streams.stream_hot_window_alerts, streams.stream_pair_join, streams.stream_late_rows):
        assert job(spark, tables).count() == 0


def test_alerts_are_the_closed_hot_windows(spark):
    tables = _topic(spark, _messages(spark, [[(1, "a", 90.0), (2, "b", 10.0)], [(200, "b", 95.0)]]))
    got = streams.stream_hot_window_alerts(spark, tables).collect()
    assert sorted((_secs(r.window_start), r.vm_id, r.avg_cpu, r.record_count) for r in got) == [
        (-40, "a", 90.0, 1), (-20, "a", 90.0, 1), (0, "a", 90.0, 1)]


def test_one_failing_query_stops_the_others(spark):
    folder = tempfile.mkdtemp(prefix="fail-test-")
    replay.stage_replay(spark, _messages(spark, [[(i, "a", 1.0)] for i in range(6)]), f"{folder}/source")
    readings = queries.watermarked_readings(replay.replay_stream(spark, f"{folder}/source"))
    written = []

    def slow(batch, batch_id):
        time.sleep(5)
        written.append(batch_id)

    def broken(batch, batch_id):
        raise OSError("sink unavailable")

    running = [queries.start(readings, slow, f"{folder}/cp1"), queries.start(readings, broken, f"{folder}/cp2")]
    with pytest.raises(Exception, match="sink unavailable"):
        queries.run_to_end(*running)
    assert len(written) < 6 and not any(query.isActive for query in running)


def test_small_batches_keep_their_partitions_for_work(spark):
    seen = []
    batch = spark.range(100).repartition(4)
    sinks._persisted(lambda df, _: seen.append(df.rdd.getNumPartitions()))(batch, 0)
    sinks._persisted(lambda df, _: seen.append(df.rdd.getNumPartitions()), only_writes=True)(batch, 0)
    assert seen == [4, 1]


def test_large_batches_are_written_by_several_tasks(spark):
    seen = []
    sinks._persisted(lambda df, _: seen.append(df.rdd.getNumPartitions()), only_writes=True)(
        spark.range(350_000).repartition(8), 0)
    assert seen == [4]


@pytest.mark.parametrize("sink, rows, columns", [
    (lambda path: sinks.day_table_sink(path, "minute"), "SELECT timestamp'2026-05-04 06:00:00' AS minute", "minute"),
    (sinks.batch_table_sink, "SELECT 1L AS id", "id"),
    (sinks.fleet_load_sink, "SELECT struct(timestamp'2026-05-04 06:00:00' AS start) AS window, 'a1' AS vm_id, "
                            "90D AS vm_mean, 2L AS n, 95D AS vm_peak", "minute"),
])
def test_batches_of_one_state_partition_are_computed_by_their_write(spark, tmp_path, sink, rows, columns):
    table, computed = str(tmp_path / "table"), spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    batch = spark.sql(rows)
    batch = batch.mapInArrow(count, batch.schema)
    with queries.state_partitions(spark, messages=1):
        spark.sparkContext.setJobGroup(table, "writes of one micro-batch")
        sink(table)(batch.where("false"), 0)
        empty = len(spark.sparkContext.statusTracker().getJobIdsForGroup(table))
        assert not list(tmp_path.glob("table/**/*.parquet"))
        computed.value = 0
        sink(table)(batch, 1)
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(table)) - empty
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert spark.read.parquet(table).select(columns).count() == 1
    # With adaptive execution, the shuffle of a rollup is a job of its own.
    assert computed.value == 1 and jobs <= (2 if sink is sinks.fleet_load_sink else 1)


def _partitions_of(spark, job, tmp_path):
    """State partitions that ``job`` used for its few messages in a session with eight shuffle partitions."""
    tables = _topic(spark, _messages(spark, [[(1, "a1", 90.0), (2, "a2", 10.0)], [(200, "a1", 95.0)]]))
    run = str(tmp_path / "run")
    job(spark, tables, run=run)
    offsets = [json.loads(file.read_text().splitlines()[1])["conf"]["spark.sql.shuffle.partitions"]
               for file in tmp_path.glob("run/checkpoint*/**/offsets/0")]
    assert offsets and spark.conf.get("spark.sql.shuffle.partitions") == "8"
    return set(offsets)


@pytest.mark.parametrize("job", [
    streams.stream_moving_average,
    streams.aggregates_repair,
    streams.aggregates_upsert,
    streams.stored_table_maintenance,
    streams.stream_all_queries,
    streams.stream_fleet_load,
    streams.stream_hot_window_alerts,
    streams.stream_message_quality,
    streams.stream_pair_join,
    streams.stream_pair_join_all,
    streams.stream_pair_join_keyed,
    streams.stream_sample_hold,
    streams.stream_sample_hold_tumbling,
])
def test_small_micro_batches_use_one_state_partition(spark, tmp_path, job):
    assert _partitions_of(spark, job, tmp_path) == {"1"}


@pytest.mark.parametrize("job", [
    streams.aggregates_repair,
    streams.aggregates_upsert,
    streams.stored_table_maintenance,
    streams.stream_all_queries,
    streams.stream_fleet_load,
    streams.stream_hot_window_alerts,
    streams.stream_message_quality,
    streams.stream_pair_join,
    streams.stream_pair_join_keyed,
    streams.stream_restart,
    streams.stream_sample_hold,
    streams.stream_sample_hold_tumbling,
])
def test_local_checkpoint_files_have_one_checksum(spark, tmp_path, monkeypatch, job):
    monkeypatch.setattr(streams, "new_run_dir", lambda _, name: str(tmp_path / name))
    job(spark, _topic(spark, _messages(spark, [[(1, "a1", 90.0), (2, "a2", 10.0)], [(70, "a1", 95.0)],
                                               [(200, "a1", 95.0)]])))
    changes = {file.name for file in tmp_path.glob("*/checkpoint*/**/state/**/*1.delta*")}
    assert changes == {"1.delta", ".1.delta.crc"}
