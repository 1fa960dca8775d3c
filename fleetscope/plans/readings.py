"""Jobs over the landed raw readings and the decoded message feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import decode, pairs, reports, windows
from fleetscope.sources.messages import read_messages
from fleetscope.sources.tables import read_input


def raw_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed raw readings table, every row."""
    return read_input(spark, tables_dir, "vm_raw_telemetry")


def message_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded readings of every keyed message (NULL event times kept)."""
    return decode.readings_from_messages(read_messages(spark, tables_dir))


def timed_message_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded keyed readings that carry an event time."""
    return message_readings(spark, tables_dir).where(F.col("event_time").isNotNull())


# --- results recomputed in batch over the raw readings -----------------------

def moving_average(spark: SparkSession, tables_dir: str, size="60 seconds",
                   slide="20 seconds") -> DataFrame:
    """Sliding-window CPU statistics per VM over the landed readings."""
    return windows.moving_average(raw_readings(spark, tables_dir), size, slide)


def sample_hold(spark: SparkSession, tables_dir: str, size="300 seconds",
                slide="10 seconds", fill: float = 0.0) -> DataFrame:
    """Last known CPU per VM over sliding windows (bounded forward fill)."""
    return windows.sample_hold(raw_readings(spark, tables_dir), size, slide, fill)


def sample_hold_tumbling(spark: SparkSession, tables_dir: str, size="30 seconds",
                         fill: float = 0.0) -> DataFrame:
    """Last known CPU per VM in tumbling windows."""
    return windows.sample_hold_tumbling(raw_readings(spark, tables_dir), size, fill)


def pair_join(spark: SparkSession, tables_dir: str, bucket="10 seconds",
              tolerance="10 seconds", prefix_len: int = 1, fill: float = 0.0) -> DataFrame:
    """Readings of different VMs with a shared id prefix in one bucket."""
    return pairs.pair_join(raw_readings(spark, tables_dir), bucket, tolerance, prefix_len, fill)


def pair_join_all(spark: SparkSession, tables_dir: str, bucket="10 seconds",
                  tolerance="10 seconds", fill: float = 0.0) -> DataFrame:
    """Readings of any two different VMs in one bucket, both orientations."""
    return pairs.pair_join_all(raw_readings(spark, tables_dir), bucket, tolerance, fill)


def pair_join_keyed(spark: SparkSession, tables_dir: str, bucket="10 seconds",
                    prefix_len: int = 1, fill: float = 0.0) -> DataFrame:
    """Per-bucket VM means paired by id prefix; one row per table key."""
    return pairs.pair_join_keyed(raw_readings(spark, tables_dir), bucket, prefix_len, fill)


# --- dashboard panels ----------------------------------------------------------

def average_series(spark: SparkSession, tables_dir: str, start=None, end=None,
                   bucket="10 seconds") -> DataFrame:
    """Mean window CPU per VM per time bucket."""
    return reports.average_series(moving_average(spark, tables_dir), start, end, bucket)


def pair_series(spark: SparkSession, tables_dir: str, start=None, end=None,
                bucket="10 seconds") -> DataFrame:
    """Mean first-VM CPU per bucket and VM pair."""
    return reports.pair_series_of_sums(pairs.vm_sums(raw_readings(spark, tables_dir)), start, end, bucket)


def held_series(spark: SparkSession, tables_dir: str, start=None, end=None,
                bucket="10 seconds") -> DataFrame:
    """Mean held CPU per VM per bucket, at window start."""
    return reports.held_series(sample_hold(spark, tables_dir), start, end, bucket)


def throughput_series(spark: SparkSession, tables_dir: str, start=None, end=None,
                      bucket="10 seconds") -> DataFrame:
    """Total records per bucket across the fleet."""
    return reports.throughput_series(moving_average(spark, tables_dir), start, end, bucket)


def series_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, max and last value of each average series."""
    return reports.series_summary(reports.average_values(moving_average(spark, tables_dir)))


def threshold_band(spark: SparkSession, tables_dir: str, steps=None, base: str = "green") -> DataFrame:
    """Average series values coloured by the absolute threshold."""
    return reports.band_series(average_series(spark, tables_dir), steps, base)


def top_keys(spark: SparkSession, tables_dir: str, start=None, k: int = 10) -> DataFrame:
    """Ten VMs with the highest mean window CPU."""
    return reports.top_keys(moving_average(spark, tables_dir), start, k)


def key_summary(spark: SparkSession, tables_dir: str, start=None, k: int = 10) -> DataFrame:
    """Ten hottest VMs with their total record counts."""
    return reports.key_summary(moving_average(spark, tables_dir), start, k)


def hot_window_alerts(spark: SparkSession, tables_dir: str, threshold: float = 80.0) -> DataFrame:
    """Moving-average windows at or above the red threshold, with run lengths."""
    return reports.hot_windows(moving_average(spark, tables_dir), threshold)


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the raw table and the three results derived from it."""
    raw = raw_readings(spark, tables_dir)
    pair_rows = pairs.count_pairs(raw).select(F.lit("vm_cpu_correlations").alias("table_name"), "rows")
    return reports.row_counts({
        "vm_raw_telemetry": raw,
        "vm_cpu_aggregates": moving_average(spark, tables_dir),
        "vm_metrics_held": sample_hold(spark, tables_dir),
    }).unionByName(pair_rows)


# --- over the decoded message feed -----------------------------------------------

def hottest_vms(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Which machines ran hottest: moving averages over every decoded
    message, then the k VMs with the highest mean window average and their
    record totals."""
    aggregates = windows.moving_average(timed_message_readings(spark, tables_dir))
    return reports.key_summary(aggregates, None, k)


def readings_from_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings of every message with a VM id."""
    return message_readings(spark, tables_dir)


def event_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with its five wire fields, unparseable ones as NULLs."""
    return decode.decode_events(read_messages(spark, tables_dir))


def message_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per first reason they cannot be used."""
    return decode.message_quality(read_messages(spark, tables_dir))


def repeated_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads delivered more than once, with copies and arrival span."""
    return decode.repeated_payloads(read_messages(spark, tables_dir))


# --- Reference SQL (DuckDB) stating what the jobs above return ---------------
# Each input table is a view under its own name.  Times are handled as epoch
# microseconds; make_timestamp turns them back into UTC timestamps.

MOVING_AVERAGE_SQL = """
WITH r AS (
  SELECT epoch_us(event_time) AS us, vm_id, min_cpu, max_cpu, avg_cpu FROM vm_raw_telemetry
), w AS (
  SELECT r.*, (us - ((us % 20000000) + 20000000) % 20000000) - k * 20000000 AS ws
  FROM r, range(0, 3) AS t(k)
)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end, vm_id,
       avg(avg_cpu) AS avg_cpu, max(max_cpu) AS max_cpu, min(min_cpu) AS min_cpu,
       count(*) AS record_count
FROM w WHERE us < ws + 60000000
GROUP BY ws, vm_id
"""

SAMPLE_HOLD_SQL = """
WITH r AS (
  SELECT epoch_us(event_time) AS us, vm_id, avg_cpu FROM vm_raw_telemetry
), w AS (
  SELECT r.*, (us - ((us % 10000000) + 10000000) % 10000000) - k * 10000000 AS ws
  FROM r, range(0, 30) AS t(k)
)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 300000000) AS window_end, vm_id,
       coalesce((max({'t': us, 'v': avg_cpu}) FILTER (WHERE avg_cpu IS NOT NULL)).v, 0.0) AS cpu_held,
       make_timestamp(max(us)) AS last_event_time
FROM w WHERE us < ws + 300000000
GROUP BY ws, vm_id
"""

SAMPLE_HOLD_TUMBLING_SQL = """
WITH r AS (
  SELECT epoch_us(event_time) AS us, vm_id, avg_cpu FROM vm_raw_telemetry
), w AS (
  SELECT r.*, us - ((us % 30000000) + 30000000) % 30000000 AS ws FROM r
)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 30000000) AS window_end, vm_id,
       coalesce((max({'t': us, 'v': avg_cpu}) FILTER (WHERE avg_cpu IS NOT NULL)).v, 0.0) AS cpu_held,
       make_timestamp(max(us)) AS last_event_time
FROM w GROUP BY ws, vm_id
"""

PAIR_JOIN_SQL = """
WITH r AS (
  SELECT epoch_us(event_time) AS us, vm_id, avg_cpu,
         epoch_us(event_time) - ((epoch_us(event_time) % 10000000) + 10000000) % 10000000 AS b
  FROM vm_raw_telemetry WHERE length(vm_id) >= 1
)
SELECT make_timestamp(a.b) AS window_start, a.vm_id AS vm_id_a, b.vm_id AS vm_id_b,
       coalesce(a.avg_cpu, 0.0) AS cpu_a, coalesce(b.avg_cpu, 0.0) AS cpu_b
FROM r AS a JOIN r AS b
  ON a.b = b.b AND substr(a.vm_id, 1, 1) = substr(b.vm_id, 1, 1)
 AND a.vm_id < b.vm_id AND abs(a.us - b.us) <= 10000000
"""

PAIR_JOIN_ALL_SQL = """
WITH r AS (
  SELECT epoch_us(event_time) AS us, vm_id, avg_cpu,
         epoch_us(event_time) - ((epoch_us(event_time) % 10000000) + 10000000) % 10000000 AS b
  FROM vm_raw_telemetry
)
SELECT make_timestamp(a.b) AS window_start, a.vm_id AS vm_id_a, b.vm_id AS vm_id_b,
       coalesce(a.avg_cpu, 0.0) AS cpu_a, coalesce(b.avg_cpu, 0.0) AS cpu_b
FROM r AS a JOIN r AS b
  ON a.b = b.b AND a.vm_id <> b.vm_id AND abs(a.us - b.us) <= 10000000
"""

PAIR_JOIN_KEYED_SQL = """
WITH m AS (
  SELECT epoch_us(event_time) - ((epoch_us(event_time) % 10000000) + 10000000) % 10000000 AS b,
         vm_id, coalesce(avg(avg_cpu), 0.0) AS cpu
  FROM vm_raw_telemetry WHERE length(vm_id) >= 1 GROUP BY 1, 2
)
SELECT make_timestamp(a.b) AS window_start, a.vm_id AS vm_id_a, b.vm_id AS vm_id_b,
       a.cpu AS cpu_a, b.cpu AS cpu_b
FROM m AS a JOIN m AS b
  ON a.b = b.b AND substr(a.vm_id, 1, 1) = substr(b.vm_id, 1, 1) AND a.vm_id < b.vm_id
"""

AVERAGE_SERIES_SQL = f"""
WITH ma AS ({MOVING_AVERAGE_SQL})
SELECT window_start AS time, vm_id AS metric, avg(avg_cpu) AS value
FROM ma GROUP BY 1, 2 ORDER BY time, metric
"""

PAIR_SERIES_SQL = f"""
WITH p AS ({PAIR_JOIN_SQL})
SELECT window_start AS time, vm_id_a || ' x ' || vm_id_b AS metric, avg(cpu_a) AS value
FROM p GROUP BY window_start, vm_id_a, vm_id_b ORDER BY time, metric
"""

HELD_SERIES_SQL = f"""
WITH h AS ({SAMPLE_HOLD_SQL})
SELECT window_start AS time, vm_id AS metric, avg(cpu_held) AS value
FROM h GROUP BY 1, 2 ORDER BY time, metric
"""

THROUGHPUT_SERIES_SQL = f"""
WITH ma AS ({MOVING_AVERAGE_SQL})
SELECT window_start AS time, 'records' AS metric, CAST(sum(record_count) AS BIGINT) AS value
FROM ma GROUP BY 1 ORDER BY time
"""

SERIES_SUMMARY_SQL = f"""
WITH s AS ({AVERAGE_SERIES_SQL})
SELECT metric, avg(value) AS mean_value, max(value) AS max_value,
       arg_max(value, time) FILTER (WHERE value IS NOT NULL) AS last_value
FROM s GROUP BY metric
"""

THRESHOLD_BAND_SQL = f"""
WITH s AS ({AVERAGE_SERIES_SQL})
SELECT time, metric, value,
       CASE WHEN value IS NULL THEN NULL WHEN value >= 80 THEN 'red' ELSE 'green' END AS band
FROM s
"""

TOP_KEYS_SQL = f"""
WITH ma AS ({MOVING_AVERAGE_SQL}),
v AS (SELECT vm_id, avg(avg_cpu) AS avg_cpu FROM ma GROUP BY vm_id)
SELECT CAST(row_number() OVER (ORDER BY avg_cpu DESC NULLS LAST, vm_id) AS INTEGER) AS rank,
       vm_id, avg_cpu
FROM v ORDER BY rank LIMIT 10
"""

KEY_SUMMARY_SQL = f"""
WITH ma AS ({MOVING_AVERAGE_SQL}),
v AS (SELECT vm_id, avg(avg_cpu) AS avg_cpu, CAST(sum(record_count) AS BIGINT) AS total_records
      FROM ma GROUP BY vm_id)
SELECT CAST(row_number() OVER (ORDER BY avg_cpu DESC NULLS LAST, vm_id) AS INTEGER) AS rank,
       vm_id, avg_cpu, total_records
FROM v ORDER BY rank LIMIT 10
"""

HOT_WINDOW_ALERTS_SQL = f"""
WITH ma AS ({MOVING_AVERAGE_SQL}),
hot AS (SELECT * FROM ma WHERE avg_cpu >= 80),
g AS (SELECT *, epoch_us(window_start) // 20000000
                - row_number() OVER (PARTITION BY vm_id ORDER BY window_start) AS grp FROM hot)
SELECT window_start, vm_id, avg_cpu, record_count,
       row_number() OVER (PARTITION BY vm_id, grp ORDER BY window_start) AS run_windows
FROM g
"""

TABLE_ROW_COUNTS_SQL = f"""
SELECT 'vm_raw_telemetry' AS table_name, count(*) AS rows FROM vm_raw_telemetry
UNION ALL SELECT 'vm_cpu_aggregates', count(*) FROM ({MOVING_AVERAGE_SQL})
UNION ALL SELECT 'vm_cpu_correlations', count(*) FROM ({PAIR_JOIN_SQL})
UNION ALL SELECT 'vm_metrics_held', count(*) FROM ({SAMPLE_HOLD_SQL})
"""

REPEATED_PAYLOADS_SQL = """
SELECT decode(value) AS value, count(*) AS copies,
       make_timestamp(min(epoch_us(broker_time))) AS first_arrival,
       make_timestamp(max(epoch_us(broker_time))) AS last_arrival
FROM telemetry_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
"""
