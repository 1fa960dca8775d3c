"""Jobs over the historical CPU trace (gzip CSV lines)."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.config import new_run_dir
from fleetscope.operators import forecast as forecasts
from fleetscope.operators import trace as ops
from fleetscope.sinks.tables import is_complete
from fleetscope.sources.tables import read_input
from fleetscope.sources.trace import scan_trace_archives, scan_trace_lines

INDEXED_COLUMNS = ("file_name", "line_no", "tick_index", "timestamp", "vm_id",
                   "min_cpu", "max_cpu", "avg_cpu")


def trace_scan(spark: SparkSession, tables_dir: str, glob: str = "*.csv.gz",
               header: bool = True) -> DataFrame:
    """Lines of every trace file matching ``glob``, without first lines."""
    return scan_trace_lines(read_input(spark, tables_dir, "cpu_trace_lines"), glob, header)


def trace_file_scan(spark: SparkSession, tables_dir: str, glob: str = "*.csv.gz",
                    header: bool = True) -> DataFrame:
    """Lines of the archived gzip files matching ``glob``, without first lines."""
    return scan_trace_archives(read_input(spark, tables_dir, "cpu_trace_files"), glob, header)


def vm_sizing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime, missed ticks, usual and near-peak CPU of every VM of the trace."""
    return ops.vm_sizing(trace_parse(spark, tables_dir))


def trace_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trace rows by position; short lines skipped, extra fields ignored."""
    return ops.parse_trace(trace_scan(spark, tables_dir))


def trace_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trace lines that cannot become readings, with the reason."""
    return ops.trace_rejects(trace_scan(spark, tables_dir))


def trace_tick_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct trace timestamps numbered from 0 in time order."""
    return ops.tick_table(trace_parse(spark, tables_dir))


def indexed_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed trace rows with their tick index."""
    indexed = ops.with_tick_index(trace_parse(spark, tables_dir))
    return indexed.select(*INDEXED_COLUMNS)


def trace_first_ticks(spark: SparkSession, tables_dir: str, n: int = 1500) -> DataFrame:
    """Parsed rows of the first ``n`` ticks."""
    return ops.first_ticks(indexed_trace(spark, tables_dir), n)


def trace_tick_sample(spark: SparkSession, tables_dir: str, n: int = 50, seed: int = 0) -> DataFrame:
    """Exactly ``min(n, rows)`` rows per tick, repeatable for a seed."""
    return ops.sample_per_tick(indexed_trace(spark, tables_dir), n, seed)


def trace_rebase(spark: SparkSession, tables_dir: str, base_time: int = 1777874400,
                 step: int = 1) -> DataFrame:
    """Parsed rows with an epoch event time of base + tick index x step."""
    rebased = ops.rebase_time(indexed_trace(spark, tables_dir), base_time, step)
    return rebased.select("file_name", "line_no", "event_time", "vm_id",
                          "min_cpu", "max_cpu", "avg_cpu")


def trace_tick_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct VMs and fleet CPU of every tick."""
    return ops.tick_profile(indexed_trace(spark, tables_dir))


def replay_events(indexed: DataFrame, n_ticks: int = 1500, per_tick: int = 50,
                  seed: int = 0, base_time: int = 1777874400, step: int = 1,
                  digits: int = 4) -> DataFrame:
    """The replay stream of a tick-indexed trace: first ``n_ticks`` ticks,
    ``per_tick`` sampled rows each, rebased epoch seconds, rounded measures."""
    sampled = ops.sample_per_tick(ops.first_ticks(indexed, n_ticks), per_tick, seed)
    return sampled.select(
        "tick_index",
        (F.lit(int(base_time)) + F.col("tick_index") * F.lit(int(step))).alias("event_time"),
        "vm_id",
        *[F.round(c, digits).alias(c) for c in ("min_cpu", "max_cpu", "avg_cpu")])


# --- Reference SQL (DuckDB) stating what the jobs above return ---------------

TRACE_SCAN_SQL = """
SELECT file_name, line_no, line FROM cpu_trace_lines
WHERE line_no > 0 AND regexp_full_match(file_name, '.*\\.csv\\.gz')
"""

TRACE_SPLIT_SQL = f"""
SELECT file_name, line_no, line,
       string_split(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), ',') AS p
FROM ({TRACE_SCAN_SQL})
"""

TRACE_PARSE_SQL = f"""
SELECT file_name, line_no, CAST(trim(p[1]) AS BIGINT) AS timestamp, p[2] AS vm_id,
       TRY_CAST(p[3] AS DOUBLE) AS min_cpu, TRY_CAST(p[4] AS DOUBLE) AS max_cpu,
       TRY_CAST(p[5] AS DOUBLE) AS avg_cpu
FROM ({TRACE_SPLIT_SQL})
WHERE len(p) >= 5 AND regexp_full_match(p[1], '\\s*[+-]?[0-9]+\\s*')
  AND TRY_CAST(p[3] AS DOUBLE) IS NOT NULL AND TRY_CAST(p[4] AS DOUBLE) IS NOT NULL
  AND TRY_CAST(p[5] AS DOUBLE) IS NOT NULL
"""

TRACE_REJECTS_SQL = f"""
SELECT file_name, line_no, line,
       CASE WHEN len(p) < 5 THEN 'too_short' ELSE 'not_numeric' END AS reason
FROM ({TRACE_SPLIT_SQL})
WHERE len(p) < 5 OR NOT regexp_full_match(p[1], '\\s*[+-]?[0-9]+\\s*')
   OR TRY_CAST(p[3] AS DOUBLE) IS NULL OR TRY_CAST(p[4] AS DOUBLE) IS NULL
   OR TRY_CAST(p[5] AS DOUBLE) IS NULL
"""

TRACE_TICK_INDEX_SQL = f"""
SELECT timestamp, CAST(dense_rank() OVER (ORDER BY timestamp) - 1 AS BIGINT) AS tick_index,
       count(*) AS rows
FROM ({TRACE_PARSE_SQL}) GROUP BY timestamp
"""

TRACE_INDEXED_SQL = f"""
SELECT p.file_name, p.line_no, t.tick_index, p.timestamp, p.vm_id, p.min_cpu, p.max_cpu, p.avg_cpu
FROM ({TRACE_PARSE_SQL}) AS p JOIN ({TRACE_TICK_INDEX_SQL}) AS t USING (timestamp)
"""

TRACE_FIRST_TICKS_SQL = f"SELECT * FROM ({TRACE_INDEXED_SQL}) WHERE tick_index < 1500"

TRACE_REBASE_SQL = f"""
SELECT file_name, line_no, make_timestamp((1777874400 + tick_index) * 1000000) AS event_time,
       vm_id, min_cpu, max_cpu, avg_cpu
FROM ({TRACE_INDEXED_SQL})
"""

TRACE_TICK_PROFILE_SQL = f"""
SELECT timestamp, tick_index, count(*) AS rows, count(DISTINCT vm_id) AS vms,
       avg(CASE WHEN NOT isnan(avg_cpu) THEN avg_cpu END) AS mean_avg_cpu,
       max(CASE WHEN NOT isnan(max_cpu) THEN max_cpu END) AS max_max_cpu
FROM ({TRACE_INDEXED_SQL}) GROUP BY timestamp, tick_index
"""

VM_SIZING_SQL = """
WITH p AS (
  SELECT string_split(trim(line, chr(9) || chr(10) || chr(13) || ' '), ',') AS f
  FROM cpu_trace_lines WHERE line_no > 0 AND file_name GLOB '*.csv.gz'
), r AS (
  SELECT TRY_CAST(f[1] AS BIGINT) AS ts, f[2] AS vm_id, TRY_CAST(f[4] AS DOUBLE) AS hi, TRY_CAST(f[5] AS DOUBLE) AS avg
  FROM p WHERE len(f) >= 5 AND regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[3] AS DOUBLE) IS NOT NULL
), good AS (
  SELECT r.*, dense_rank() OVER (ORDER BY ts) AS tick FROM r
  WHERE ts IS NOT NULL AND hi IS NOT NULL AND avg IS NOT NULL
)
SELECT vm_id, min(ts) AS first_tick, max(ts) AS last_tick, count(DISTINCT ts) AS ticks,
       max(tick) - min(tick) + 1 - count(DISTINCT ts) AS missed_ticks,
       avg(avg) FILTER (WHERE NOT isnan(avg)) AS mean_cpu,
       quantile_disc(hi, 0.95) FILTER (WHERE NOT isnan(hi)) AS p95_max_cpu,
       avg(CAST(avg >= 80 AS INT)) FILTER (WHERE NOT isnan(avg)) AS hot_share
FROM good GROUP BY vm_id
"""


def cpu_forecast(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Each VM's CPU at the last fifth of the ticks, forecast from the tick before.

    The model learns from the ticks before those and is saved at ``model_path``.  If
    a model is there already, it is used and nothing is learned.
    """
    model_path = model_path or f"{new_run_dir(spark, 'cpu_forecast')}/model"
    indexed = indexed_trace(spark, tables_dir)
    ticks = indexed.agg(F.max("tick_index") + 1).first()[0] or 0
    rows = forecasts.lagged_readings(indexed)
    if is_complete(spark, f"{model_path}/metadata"):
        model = LinearRegressionModel.load(model_path)
    else:
        model = forecasts.learn(rows.where(5 * F.col("tick_index") < 4 * ticks))
        if model:
            model.save(model_path)
    return forecasts.forecast(rows.where(5 * F.col("tick_index") >= 4 * ticks), model)
