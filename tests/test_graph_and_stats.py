"""Connected components, approximate statistics and chunked time scans."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F

from fleetscope.operators import fleet, graph
from fleetscope.operators.joins import join_bounded, measured_size
from fleetscope.operators.windows import sample_hold
from fleetscope.plans import fleet as fleet_jobs
from fleetscope.plans import readings


def _components_brute_force(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in parent}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    # A long chain, the worst case for label propagation.
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in graph.connected_components(df).collect()}
    expected = {n: c for n, c in _components_brute_force([e for e in edges if e[0] != e[1]]).items()}
    expected = {n: c for n, c in expected.items() if any(n in e for e in edges if e[0] != e[1])}
    assert got == expected


def _rank_ok(values, reported, q, tol=0.01):
    values = sorted(values)
    n = len(values)
    slack = max(1, int(tol * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == reported]
    return any(abs(r - q * n) <= slack for r in ranks)


def test_fleet_quantiles_within_rank_tolerance(spark, sf001):
    raw = readings.raw_readings(spark, sf001)
    got = fleet.fleet_cpu_quantiles(raw).collect()
    by_minute = {}
    for r in raw.collect():
        if r.avg_cpu == r.avg_cpu:
            minute = r.event_time.replace(second=0, microsecond=0)
            by_minute.setdefault(minute, []).append(r.avg_cpu)
    assert len(got) == len(by_minute)
    for row in got:
        values = by_minute[row.minute]
        assert row.readings == len(values)
        for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert _rank_ok(values, v, q), (row.minute, q, v)


def test_active_vm_count_close_to_exact(spark, sf001):
    got = fleet_jobs.active_vm_count(spark, sf001).collect()
    rows = readings.message_readings(spark, sf001).where("event_time is not null").collect()
    exact, msgs = {}, {}
    for r in rows:
        m = r.event_time.replace(second=0, microsecond=0)
        exact.setdefault(m, set()).add(r.vm_id)
        msgs[m] = msgs.get(m, 0) + 1
    assert {r.minute for r in got} == set(exact)
    for r in got:
        n = len(exact[r.minute])
        assert r.messages == msgs[r.minute]
        assert abs(r.active_vms - n) <= (1 if n < 20 else 0.05 * n)


def test_arrival_delay_quantiles(spark, sf001):
    got = {r.minute: r for r in fleet_jobs.arrival_delay_quantiles(spark, sf001).collect()}
    from fleetscope.operators.decode import readings_from_messages
    from fleetscope.sources.messages import read_messages
    rows = readings_from_messages(read_messages(spark, sf001), keep=("broker_time",)) \
        .where("event_time is not null").collect()
    delays = {}
    for r in rows:
        d = (r.broker_time - r.event_time).total_seconds()
        delays.setdefault(r.broker_time.replace(second=0, microsecond=0), []).append(d)
    assert set(got) == set(delays)
    for minute, values in delays.items():
        row = got[minute]
        assert row.messages == len(values)
        assert abs(row.max_delay - max(values)) < 1e-6
        assert row.over_30s == sum(v > 30 for v in values)
        assert _rank_ok([round(v, 6) for v in values], round(row.p50, 6), 0.5)
        assert _rank_ok([round(v, 6) for v in values], round(row.p99, 6), 0.99)


GAPS_SQL_TEN_MINUTE = """
WITH t AS (SELECT DISTINCT vm_id, epoch_us(event_time) AS us FROM vm_raw_telemetry),
l AS (SELECT vm_id, us, lag(us) OVER (PARTITION BY vm_id ORDER BY us) AS prev FROM t)
SELECT vm_id, make_timestamp(prev) AS gap_start, make_timestamp(us) AS gap_end,
       (us - prev) / 1000000.0 AS gap_seconds
FROM l WHERE us - prev > 60000000
"""


def test_reporting_gaps_across_chunks(spark, sf001):
    # Small chunks make most predecessors come from an earlier chunk.
    got = fleet.reporting_gaps(readings.raw_readings(spark, sf001), max_gap="60 seconds",
                               chunk="5 minutes")
    assert_same_rows(got, GAPS_SQL_TEN_MINUTE, sf001)


ANOMALY_SQL_SHORT = """
WITH r AS (
  SELECT epoch_us(event_time) AS us, vm_id, avg_cpu,
         CASE WHEN NOT isnan(avg_cpu) THEN avg_cpu END AS x FROM vm_raw_telemetry
), s AS (
  SELECT *, count(x) OVER w AS n, avg(x) OVER w AS baseline_mean, stddev_pop(x) OVER w AS baseline_std
  FROM r WINDOW w AS (PARTITION BY vm_id ORDER BY us RANGE BETWEEN 300000000 PRECEDING AND 1 PRECEDING)
)
SELECT make_timestamp(us) AS event_time, vm_id, avg_cpu, baseline_mean, baseline_std,
       (avg_cpu - baseline_mean) / baseline_std AS z
FROM s WHERE NOT isnan(avg_cpu) AND n >= 3 AND baseline_std > 0
  AND abs((avg_cpu - baseline_mean) / baseline_std) > 1.5
"""


def test_anomaly_flags_across_chunks(spark, sf001):
    got = fleet.cpu_anomaly_flags(readings.raw_readings(spark, sf001), lookback="300 seconds",
                                  min_history=3, z_limit=1.5)
    assert got.count() > 50
    assert_same_rows(got, ANOMALY_SQL_SHORT, sf001, rel=1e-7)


def test_daily_rollup_spans_days(spark):
    t0 = dt.datetime(2026, 5, 4, 23, 59, 50)
    rows = [(t0 + dt.timedelta(seconds=s), "v", 1.0, 2.0, float(s)) for s in (0, 5, 15, 20)]
    df = spark.createDataFrame(rows, "event_time timestamp, vm_id string, min_cpu double, max_cpu double, avg_cpu double")
    got = sorted((str(r.day), r.readings, r.avg_cpu) for r in fleet.vm_daily_rollup(df).collect())
    assert got == [("2026-05-04", 2, 2.5), ("2026-05-05", 2, 17.5)]


def test_anomaly_constant_baseline_never_flags(spark):
    t0 = dt.datetime(2026, 5, 4, 6, 0, 0)
    rows = [(t0 + dt.timedelta(seconds=i), "flat", 50.3) for i in range(30)]
    rows.append((t0 + dt.timedelta(seconds=30), "flat", 95.0))
    rows += [(t0 + dt.timedelta(seconds=i), "wavy", 49.0 if i % 2 else 51.0) for i in range(30)]
    rows.append((t0 + dt.timedelta(seconds=30), "wavy", 95.0))
    rows.append((t0 + dt.timedelta(seconds=30), "wavy", float("nan")))
    df = spark.createDataFrame(rows, "event_time timestamp, vm_id string, avg_cpu double")
    got = fleet.cpu_anomaly_flags(df).collect()
    assert [(r.vm_id, r.avg_cpu) for r in got] == [("wavy", 95.0)]
    assert abs(got[0].baseline_mean - 50.0) < 1e-12 and abs(got[0].baseline_std - 1.0) < 1e-12


def test_vm_clock_skew_against_exact_delays(spark, sf001):
    from fleetscope.operators.decode import readings_from_messages
    from fleetscope.sources.messages import read_messages

    got = {r.vm_id: r for r in fleet_jobs.vm_clock_skew(spark, sf001).collect()}
    rows = readings_from_messages(read_messages(spark, sf001), keep=("broker_time",)) \
        .where("event_time is not null").collect()
    delays = {}
    for r in rows:
        delays.setdefault(r.vm_id, []).append((r.broker_time - r.event_time).total_seconds())
    assert set(got) == set(delays)
    for vm, values in delays.items():
        row = got[vm]
        assert row.messages == len(values)
        assert abs(row.min_delay - min(values)) < 1e-6
        assert abs(row.late_share - sum(v > 30 for v in values) / len(values)) < 1e-12
        assert _rank_ok([round(v, 6) for v in values], round(row.p50_delay, 6), 0.5)
    assert any(r.skewed for r in got.values())


def test_correlated_groups_against_sql_and_union_find(spark, sf001):
    from compare import duck_rows

    _, rows = duck_rows(fleet_jobs.PAIR_CPU_CORRELATION_SQL, sf001)
    edges = [(a, b) for a, b, _, r in rows if r is not None and r >= 0.9]
    expected = _components_brute_force(edges)
    sizes = {}
    for root in expected.values():
        sizes[root] = sizes.get(root, 0) + 1
    got = {r.vm_id: (r.group_id, r.group_size) for r in fleet_jobs.correlated_vm_groups(spark, sf001).collect()}
    assert got == {n: (root, sizes[root]) for n, root in expected.items()}
    assert got


def test_anomaly_flags_of_tiny_spreads_and_huge_values(spark):
    t0 = dt.datetime(2026, 5, 4, 6, 0, 0)
    rows = [(t0 + dt.timedelta(seconds=i), "tiny", 50.0 + 1e-9 * (i % 2)) for i in range(30)]
    rows += [(t0 + dt.timedelta(seconds=30), "tiny", 51.0)] * 2
    rows += [(t0 + dt.timedelta(seconds=i), "huge", float(i % 2)) for i in range(30)]
    rows.append((t0 + dt.timedelta(seconds=30), "huge", 1e12))
    df = spark.createDataFrame(rows, "event_time timestamp, vm_id string, avg_cpu double")
    got = sorted((r.vm_id, r.avg_cpu) for r in fleet.cpu_anomaly_flags(df).collect())
    assert got == [("huge", 1e12), ("tiny", 51.0), ("tiny", 51.0)]


def test_constant_cpu_has_no_correlation(spark):
    t0 = dt.datetime(2026, 5, 4, 6, 0, 0)
    rows = [(t0 + dt.timedelta(minutes=m, seconds=s), "a1", 0.1) for m in range(20) for s in range(3 if m % 2 else 1)]
    rows += [(t0 + dt.timedelta(minutes=m), "a2", float(m % 2)) for m in range(20)]
    df = spark.createDataFrame(rows, "event_time timestamp, vm_id string, avg_cpu double")
    assert [r.correlation for r in fleet.pair_cpu_correlation(df).collect()] == [None]


def _idle_and_moving_vms(spark):
    """Two VMs that never move, also one that shares only two minutes with the others, and two that move alike."""
    t0 = dt.datetime(2026, 5, 4, 6, 0, 0)
    rows = [(t0 + dt.timedelta(minutes=m), vm, cpu) for m in range(12)
            for vm, cpu in (("a1", 0.0), ("a2", 5.0), ("a4", float(m % 3)), ("a5", 2.0 * (m % 3)))]
    rows += [(t0 + dt.timedelta(minutes=m), "a3", 0.0) for m in range(2)]
    return spark.createDataFrame(rows, "event_time timestamp, vm_id string, avg_cpu double")


def test_idle_vms_have_no_correlation(spark):
    got = {(r.vm_id_a, r.vm_id_b): r.correlation
           for r in fleet.pair_cpu_correlation(_idle_and_moving_vms(spark)).collect()}
    assert got.pop(("a4", "a5")) == pytest.approx(1.0)
    assert got == dict.fromkeys([("a1", "a2"), ("a1", "a4"), ("a1", "a5"), ("a2", "a4"), ("a2", "a5")])


def test_idle_vms_are_in_no_group(spark, tmp_path):
    _idle_and_moving_vms(spark).write.parquet(f"{tmp_path}/vm_raw_telemetry.parquet")
    got = fleet_jobs.correlated_vm_groups(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == [("a4", "a4", 2), ("a5", "a4", 2)]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(700)], "src int, dst int")
    assert {r.component for r in graph.connected_components(edges).collect()} == {0}


def test_silent_windows_count_as_filled(spark):
    t0 = dt.datetime(2026, 5, 4, 6, 0, 0)
    rows = [(t0, "a", 1.0), (t0 + dt.timedelta(seconds=70), "a", 1.0), (t0, "b", 1.0)]
    df = spark.createDataFrame(rows, "event_time timestamp, vm_id string, avg_cpu double")
    held = sample_hold(df, "30 seconds", "10 seconds")
    got = {r.vm_id: (r.windows, r.filled_windows) for r in fleet.hold_fill_share(held).collect()}
    assert got == {"a": (10, 4), "b": (3, 0)}


def test_lookup_is_broadcast_by_its_measured_bytes(spark):
    large = spark.range(100).withColumnRenamed("id", "k")
    small = large.withColumn("wide", F.repeat(F.lit("w"), 1000))
    assert measured_size(small)[0] == 100 and 100_000 < measured_size(small)[1] < 120_000
    assert measured_size(small.where("k < 0")) == (0, 0)
    for limit, hinted in ((200_000, True), (50_000, False)):
        joined = join_bounded(large, small, "k", max_bytes=limit)
        assert ("strategy=broadcast" in joined._jdf.queryExecution().analyzed().toString()) is hinted
        assert joined.count() == 100
