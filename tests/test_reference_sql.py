"""Each batch job against its DuckDB reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from fleetscope.plans import fleet, readings, trace

CASES = [
    (readings.moving_average, readings.MOVING_AVERAGE_SQL, False),
    (readings.sample_hold, readings.SAMPLE_HOLD_SQL, False),
    (readings.sample_hold_tumbling, readings.SAMPLE_HOLD_TUMBLING_SQL, False),
    (readings.pair_join, readings.PAIR_JOIN_SQL, False),
    (readings.pair_join_all, readings.PAIR_JOIN_ALL_SQL, False),
    (readings.pair_join_keyed, readings.PAIR_JOIN_KEYED_SQL, False),
    (readings.average_series, readings.AVERAGE_SERIES_SQL, True),
    (readings.pair_series, readings.PAIR_SERIES_SQL, True),
    (readings.held_series, readings.HELD_SERIES_SQL, True),
    (readings.throughput_series, readings.THROUGHPUT_SERIES_SQL, True),
    (readings.series_summary, readings.SERIES_SUMMARY_SQL, False),
    (readings.threshold_band, readings.THRESHOLD_BAND_SQL, False),
    (readings.top_keys, readings.TOP_KEYS_SQL, True),
    (readings.key_summary, readings.KEY_SUMMARY_SQL, True),
    (readings.hot_window_alerts, readings.HOT_WINDOW_ALERTS_SQL, False),
    (readings.table_row_counts, readings.TABLE_ROW_COUNTS_SQL, False),
    (readings.repeated_payloads, readings.REPEATED_PAYLOADS_SQL, False),
    (fleet.fleet_load_series, fleet.FLEET_LOAD_SERIES_SQL, False),
    (fleet.vm_daily_rollup, fleet.VM_DAILY_ROLLUP_SQL, False),
    (fleet.reporting_gaps, fleet.REPORTING_GAPS_SQL, False),
    (fleet.cpu_anomaly_flags, fleet.CPU_ANOMALY_FLAGS_SQL, False),
    (fleet.pair_cpu_correlation, fleet.PAIR_CPU_CORRELATION_SQL, False),
    (fleet.top_talkers, fleet.TOP_TALKERS_SQL, True),
    (fleet.hold_fill_share, fleet.HOLD_FILL_SHARE_SQL, False),
    (trace.trace_scan, trace.TRACE_SCAN_SQL, False),
    (trace.trace_parse, trace.TRACE_PARSE_SQL, False),
    (trace.trace_rejects, trace.TRACE_REJECTS_SQL, False),
    (trace.trace_tick_index, trace.TRACE_TICK_INDEX_SQL, False),
    (trace.trace_first_ticks, trace.TRACE_FIRST_TICKS_SQL, False),
    (trace.trace_rebase, trace.TRACE_REBASE_SQL, False),
    (trace.trace_tick_profile, trace.TRACE_TICK_PROFILE_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql, ordered):
    assert_same_rows(job(spark, sf001), sql, sf001, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, job, sql, ordered):
    odd = str(data_root / "odd")
    assert_same_rows(job(spark, odd), sql, odd, ordered=ordered)
