"""Every named job, for the command-line runner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetscope.plans import fleet, readings, storage, streams, trace

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # batch results and dashboard panels over the landed readings
    "moving_average": readings.moving_average,
    "sample_hold": readings.sample_hold,
    "sample_hold_tumbling": readings.sample_hold_tumbling,
    "pair_join": readings.pair_join,
    "pair_join_all": readings.pair_join_all,
    "pair_join_keyed": readings.pair_join_keyed,
    "average_series": readings.average_series,
    "pair_series": readings.pair_series,
    "held_series": readings.held_series,
    "throughput_series": readings.throughput_series,
    "series_summary": readings.series_summary,
    "threshold_band": readings.threshold_band,
    "top_keys": readings.top_keys,
    "key_summary": readings.key_summary,
    "hot_window_alerts": readings.hot_window_alerts,
    "table_row_counts": readings.table_row_counts,
    # the decoded message feed
    "hottest_vms": readings.hottest_vms,
    "readings_from_messages": readings.readings_from_messages,
    "event_decode": readings.event_decode,
    "message_quality_report": readings.message_quality_report,
    "repeated_payloads": readings.repeated_payloads,
    # fleet statistics
    "fleet_cpu_quantiles": fleet.fleet_cpu_quantiles,
    "active_vm_count": fleet.active_vm_count,
    "arrival_delay_quantiles": fleet.arrival_delay_quantiles,
    "vm_clock_skew": fleet.vm_clock_skew,
    "fleet_load_series": fleet.fleet_load_series,
    "vm_daily_rollup": fleet.vm_daily_rollup,
    "top_talkers": fleet.top_talkers,
    "reporting_gaps": fleet.reporting_gaps,
    "hold_fill_share": fleet.hold_fill_share,
    "cpu_anomaly_flags": fleet.cpu_anomaly_flags,
    "pair_cpu_correlation": fleet.pair_cpu_correlation,
    "correlated_vm_groups": fleet.correlated_vm_groups,
    # trace ingestion
    "trace_scan": trace.trace_scan,
    "trace_file_scan": trace.trace_file_scan,
    "trace_parse": trace.trace_parse,
    "trace_rejects": trace.trace_rejects,
    "vm_sizing_report": trace.vm_sizing_report,
    "trace_tick_index": trace.trace_tick_index,
    "trace_first_ticks": trace.trace_first_ticks,
    "trace_tick_sample": trace.trace_tick_sample,
    "trace_rebase": trace.trace_rebase,
    "trace_tick_profile": trace.trace_tick_profile,
    # stored tables and publishing
    "aggregates_check": storage.aggregates_check,
    "held_check": storage.held_check,
    "pairs_check": storage.pairs_check,
    "aggregates_table_write": storage.aggregates_table_write,
    "stored_range_read": storage.stored_range_read,
    "raw_landing": storage.raw_landing,
    "event_roundtrip": storage.event_roundtrip,
    "events_publish": storage.events_publish,
    "trace_to_table": storage.trace_to_table,
    "trace_replay": storage.trace_replay,
    "dashboard_refresh": storage.dashboard_refresh,
    # stream jobs replayed over the landed topic
    "stream_moving_average": streams.stream_moving_average,
    "stream_sample_hold": streams.stream_sample_hold,
    "stream_sample_hold_tumbling": streams.stream_sample_hold_tumbling,
    "stream_pair_join": streams.stream_pair_join,
    "stream_pair_join_all": streams.stream_pair_join_all,
    "stream_pair_join_keyed": streams.stream_pair_join_keyed,
    "stream_hot_window_alerts": streams.stream_hot_window_alerts,
    "stream_late_rows": streams.stream_late_rows,
    "stream_fleet_load": streams.stream_fleet_load,
    "stream_message_quality": streams.stream_message_quality,
    "stream_raw_landing": streams.stream_raw_landing,
    "stream_restart": streams.stream_restart,
    "stream_all_queries": streams.stream_all_queries,
    "aggregates_upsert": streams.aggregates_upsert,
    "aggregates_repair": streams.aggregates_repair,
    "stored_table_maintenance": streams.stored_table_maintenance,
    "stream_topic_archive": streams.stream_topic_archive,
    "archive_replay_stream": streams.archive_replay_stream,
    "cpu_forecast": trace.cpu_forecast,
}
