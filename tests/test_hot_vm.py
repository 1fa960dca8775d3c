"""Jobs over readings where one VM holds a third of all rows.

The generated table is made up for the test: a flooding VM reporting
several times a second (same-second readings with different values, exact
repeats, NaN and NULL measures) next to ordinary VMs.
"""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

from compare import assert_same_rows
from fleetscope.plans import fleet, readings

BASE = dt.datetime(2026, 5, 4, 5, 0, 0, tzinfo=dt.timezone.utc)


def _rows():
    rng = random.Random(11)
    rows = []
    normal = ["Aquiet", "Aslow", "Bsteady", "bcase"]
    for vm in normal:
        t = rng.randint(0, 20)
        while t < 2 * 3600:
            cpu = round(rng.uniform(5, 95), 4)
            rows.append((t, vm, round(cpu * 0.5, 4), round(cpu * 1.3, 4), cpu))
            t += rng.choice([10, 15, 30, 60, 400])
    hot = []
    for t in range(0, 2 * 3600, 2):
        for _ in range(rng.randint(1, 3)):
            cpu = round(rng.uniform(20, 99), 4)
            low = None if rng.random() < 0.05 else round(cpu / 2, 4)
            value = float("nan") if rng.random() < 0.01 else cpu
            hot.append((t, "Ahot", low, round(cpu + 5, 4), value))
    hot += hot[::40]  # exact repeats
    rows += hot
    assert len(hot) * 3 >= len(rows)
    return [(BASE + dt.timedelta(seconds=t), vm, lo, hi, avg) for t, vm, lo, hi, avg in rows]


@pytest.fixture(scope="module")
def hot_dir(spark):
    folder = tempfile.mkdtemp(prefix="hot-vm-")
    df = spark.createDataFrame(
        _rows(), "event_time timestamp, vm_id string, min_cpu double, max_cpu double, avg_cpu double")
    df.repartition(4).write.parquet(f"{folder}/vm_raw_telemetry.parquet")
    return folder


CASES = [
    (readings.moving_average, readings.MOVING_AVERAGE_SQL),
    (readings.sample_hold, readings.SAMPLE_HOLD_SQL),
    (readings.sample_hold_tumbling, readings.SAMPLE_HOLD_TUMBLING_SQL),
    (readings.pair_join_keyed, readings.PAIR_JOIN_KEYED_SQL),
    (readings.hot_window_alerts, readings.HOT_WINDOW_ALERTS_SQL),
    (readings.key_summary, readings.KEY_SUMMARY_SQL),
    (fleet.fleet_load_series, fleet.FLEET_LOAD_SERIES_SQL),
    (fleet.vm_daily_rollup, fleet.VM_DAILY_ROLLUP_SQL),
    (fleet.reporting_gaps, fleet.REPORTING_GAPS_SQL),
    (fleet.cpu_anomaly_flags, fleet.CPU_ANOMALY_FLAGS_SQL),
    (fleet.hold_fill_share, fleet.HOLD_FILL_SHARE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_hot_vm_matches_reference_sql(spark, hot_dir, job, sql):
    assert_same_rows(job(spark, hot_dir), sql, hot_dir, rel=1e-7)
