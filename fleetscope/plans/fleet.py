"""Fleet statistics, anomaly and relationship jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import decode, fleet, graph
from fleetscope.plans.readings import message_readings, raw_readings
from fleetscope.sources.messages import read_messages


def fleet_cpu_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50/p95/p99 of average CPU across the fleet per minute."""
    return fleet.fleet_cpu_quantiles(raw_readings(spark, tables_dir))


def active_vm_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and approximate distinct reporting VMs per minute."""
    return fleet.active_vm_count(message_readings(spark, tables_dir))


def arrival_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delay behind event time per arrival minute."""
    readings = decode.readings_from_messages(read_messages(spark, tables_dir),
                                             keep=("partition", "offset", "broker_time"))
    return fleet.arrival_delay_quantiles(readings)


def vm_clock_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-VM arrival delay profile, flagging agents whose clocks lag."""
    readings = decode.readings_from_messages(read_messages(spark, tables_dir),
                                             keep=("partition", "offset", "broker_time"))
    return fleet.vm_clock_skew(readings)


def hold_fill_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per VM, the share of sample-and-hold windows left to the fill value."""
    from fleetscope.operators.windows import sample_hold

    return fleet.hold_fill_share(sample_hold(raw_readings(spark, tables_dir)))


def fleet_load_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute: mean of VM means, reporting VMs, readings, peak CPU."""
    return fleet.fleet_load_series(raw_readings(spark, tables_dir))


def vm_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily per-VM CPU rollup of the landed readings."""
    return fleet.vm_daily_rollup(raw_readings(spark, tables_dir))


def top_talkers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The VMs sending the most messages and their share."""
    return fleet.top_talkers(message_readings(spark, tables_dir), k)


def reporting_gaps(spark: SparkSession, tables_dir: str, max_gap="300 seconds") -> DataFrame:
    """Silences longer than the five-minute hold in each VM's readings."""
    return fleet.reporting_gaps(raw_readings(spark, tables_dir), max_gap)


def cpu_anomaly_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings more than three deviations from their VM's trailing hour."""
    return fleet.cpu_anomaly_flags(raw_readings(spark, tables_dir))


def pair_cpu_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of per-minute CPU for VM pairs sharing a prefix."""
    return fleet.pair_cpu_correlation(raw_readings(spark, tables_dir))


def correlated_vm_groups(spark: SparkSession, tables_dir: str,
                         min_correlation: float = 0.9) -> DataFrame:
    """Connected components of the strongly correlated VM pairs."""
    pairs = pair_cpu_correlation(spark, tables_dir)
    edges = pairs.where(F.col("correlation") >= F.lit(float(min_correlation)))
    components = graph.connected_components(edges, "vm_id_a", "vm_id_b")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("vm_id"), F.col("component").alias("group_id"), "group_size")


# --- Reference SQL (DuckDB) stating what the exact jobs above return ---------

FLEET_LOAD_SERIES_SQL = """
WITH r AS (
  SELECT epoch_us(event_time) - ((epoch_us(event_time) % 60000000) + 60000000) % 60000000 AS m,
         vm_id, avg_cpu, max_cpu FROM vm_raw_telemetry
), v AS (
  SELECT m, vm_id, avg(avg_cpu) AS vm_mean, count(*) AS n, max(max_cpu) AS vm_peak FROM r GROUP BY 1, 2
)
SELECT make_timestamp(m) AS minute, count(*) AS vms, CAST(sum(n) AS BIGINT) AS readings,
       avg(vm_mean) AS fleet_cpu, max(vm_peak) AS peak_cpu
FROM v GROUP BY m
"""

VM_DAILY_ROLLUP_SQL = """
SELECT CAST(make_timestamp(epoch_us(event_time)) AS DATE) AS day, vm_id, count(*) AS readings,
       avg(avg_cpu) AS avg_cpu, max(max_cpu) AS max_cpu, min(min_cpu) AS min_cpu,
       make_timestamp(min(epoch_us(event_time))) AS first_seen,
       make_timestamp(max(epoch_us(event_time))) AS last_seen
FROM vm_raw_telemetry GROUP BY 1, 2
"""

REPORTING_GAPS_SQL = """
WITH t AS (SELECT DISTINCT vm_id, epoch_us(event_time) AS us FROM vm_raw_telemetry),
l AS (SELECT vm_id, us, lag(us) OVER (PARTITION BY vm_id ORDER BY us) AS prev FROM t)
SELECT vm_id, make_timestamp(prev) AS gap_start, make_timestamp(us) AS gap_end,
       (us - prev) / 1000000.0 AS gap_seconds
FROM l WHERE us - prev > 300000000
"""

CPU_ANOMALY_FLAGS_SQL = """
WITH r AS (
  SELECT event_time, epoch_us(event_time) AS us, vm_id, avg_cpu,
         CASE WHEN NOT isnan(avg_cpu) THEN avg_cpu END AS x FROM vm_raw_telemetry
), s AS (
  SELECT *,
    count(x) OVER w AS n, avg(x) OVER w AS baseline_mean, stddev_pop(x) OVER w AS baseline_std
  FROM r
  WINDOW w AS (PARTITION BY vm_id ORDER BY us RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING)
)
SELECT make_timestamp(us) AS event_time, vm_id, avg_cpu, baseline_mean, baseline_std,
       (avg_cpu - baseline_mean) / baseline_std AS z
FROM s
WHERE NOT isnan(avg_cpu) AND n >= 20 AND baseline_std > 0
  AND abs((avg_cpu - baseline_mean) / baseline_std) > 3
"""

PAIR_CPU_CORRELATION_SQL = """
WITH m AS (
  SELECT epoch_us(event_time) // 60000000 AS b, vm_id, avg(avg_cpu) AS cpu
  FROM vm_raw_telemetry WHERE avg_cpu IS NOT NULL AND NOT isnan(avg_cpu) AND length(vm_id) >= 1
  GROUP BY 1, 2
), j AS (
  SELECT a.vm_id AS vm_id_a, b.vm_id AS vm_id_b, a.cpu AS x, b.cpu AS y
  FROM m AS a JOIN m AS b
    ON a.b = b.b AND substr(a.vm_id, 1, 1) = substr(b.vm_id, 1, 1) AND a.vm_id < b.vm_id
)
SELECT vm_id_a, vm_id_b, count(*) AS buckets,
       CASE WHEN min(x) = max(x) OR min(y) = max(y) THEN NULL ELSE corr(x, y) END AS correlation
FROM j GROUP BY 1, 2 HAVING count(*) >= 10
"""

HOLD_FILL_SHARE_SQL = """
WITH r AS (
  SELECT epoch_us(event_time) AS us, vm_id, avg_cpu FROM vm_raw_telemetry
), w AS (
  SELECT r.*, (us - ((us % 10000000) + 10000000) % 10000000) - k * 10000000 AS ws
  FROM r, range(0, 30) AS t(k)
), h AS (
  SELECT DISTINCT ws, vm_id FROM w WHERE us < ws + 300000000
), g AS (
  SELECT vm_id, (max(ws) - min(ws)) // 10000000 + 1 AS windows, count(*) AS present FROM h GROUP BY vm_id
)
SELECT vm_id, windows, windows - present AS filled_windows, (windows - present) / windows AS fill_share
FROM g
"""

TOP_TALKERS_SQL = """
WITH k AS (
  SELECT json_extract(decode(value), '$.vm_id') AS j FROM telemetry_messages
  WHERE json_valid(decode(value))
), ids AS (
  SELECT CASE WHEN json_type(j) = 'VARCHAR' THEN json_extract_string(j, '$')
              WHEN json_type(j) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(j AS VARCHAR) END AS vm_id
  FROM k
), c AS (SELECT vm_id, count(*) AS messages FROM ids WHERE vm_id IS NOT NULL GROUP BY vm_id)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, vm_id) AS INTEGER) AS rank, vm_id, messages,
       messages / (SELECT sum(messages) FROM c) AS share
FROM c ORDER BY rank LIMIT 10
"""
