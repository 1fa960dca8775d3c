"""CPU trace lines to typed, tick-numbered, sampled and rebased rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.timecols import epoch_to_timestamp
from fleetscope.operators.joins import join_bounded

#: Field positions of a trace line: timestamp, vm_id, min_cpu, max_cpu, avg_cpu.
TRACE_FIELDS = ("timestamp", "vm_id", "min_cpu", "max_cpu", "avg_cpu")

_INTEGER = r"^\s*[+-]?[0-9]+\s*$"
_NUMBER = r"^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*$"


def _classified(lines: DataFrame) -> DataFrame:
    """Lines with their typed fields and ``reason`` (NULL for a good line).

    The line is split once and each field validated and typed once (``get``
    yields NULL past the end of a short line instead of failing).  The
    typed fields come out of a one-element ``inline`` generator: the
    optimizer keeps filters on generator output above it, so selecting
    good or rejected lines tests the cheap NULL checks below instead of
    re-running the split, regular expressions and casts inside the filter.
    """
    stripped = F.regexp_replace("line", r"(?U)^\s+|\s+$", "")
    split = lines.select("*", F.split(stripped, ",", -1).alias("_parts"))
    parts = F.col("_parts")
    fields = [F.get(parts, i) for i in range(len(TRACE_FIELDS))]
    typed = F.struct(
        F.size(parts).alias("_n"),
        F.when(fields[0].rlike(_INTEGER), F.trim(fields[0]).try_cast("long")).alias("_timestamp"),
        fields[1].alias("_vm_id"),
        *[F.when(fields[i].rlike(_NUMBER), F.trim(fields[i]).try_cast("double")).alias(f"_{name}")
          for i, name in enumerate(TRACE_FIELDS) if i >= 2])
    staged = split.select("*", F.inline(F.array(typed))).drop("_parts")
    numeric_ok = F.col("_timestamp").isNotNull()
    for name in TRACE_FIELDS[2:]:
        numeric_ok = numeric_ok & F.col(f"_{name}").isNotNull()
    reason = (F.when(F.col("_n") < 5, F.lit("too_short"))
              .when(~numeric_ok, F.lit("not_numeric")))
    return staged.select("*", reason.alias("reason"))


def parse_trace(lines: DataFrame) -> DataFrame:
    """Typed rows of the trace lines that are neither short nor malformed.

    A line is stripped of white space at both ends and split on every comma
    (no quoting).  Fewer than 5 fields: skipped; fields after the fifth:
    ignored.  The timestamp must be a decimal integer (``300.5`` is
    rejected) and each measure a decimal number (``nan`` is NaN).
    """
    c = _classified(lines)
    return c.where(F.col("reason").isNull()).select(
        "file_name", "line_no", *[F.col(f"_{name}").alias(name) for name in TRACE_FIELDS])


def trace_rejects(lines: DataFrame) -> DataFrame:
    """Lines :func:`parse_trace` leaves out, with ``too_short`` or ``not_numeric``."""
    c = _classified(lines)
    return c.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def tick_table(parsed: DataFrame) -> DataFrame:
    """One row per distinct trace timestamp: ``tick_index`` from 0 in
    numeric order (not file order) and its row count.

    The distinct timestamps are found by a partial aggregation; only that
    small set (one row per 300 s of trace time) is ranked in one ordered
    window.
    """
    ticks = parsed.groupBy("timestamp").agg(F.count(F.lit(1)).alias("rows"))
    rank = F.dense_rank().over(Window.orderBy("timestamp")) - 1
    return ticks.select("timestamp", rank.cast("long").alias("tick_index"), "rows")


def with_tick_index(parsed: DataFrame, ticks: DataFrame | None = None) -> DataFrame:
    """Parsed rows with their ``tick_index``; the tick table is broadcast
    only after its row count is checked."""
    ticks = tick_table(parsed) if ticks is None else ticks
    return join_bounded(parsed, ticks.select("timestamp", "tick_index"), "timestamp")


def vm_sizing(parsed: DataFrame, high: float = 80.0) -> DataFrame:
    """Profile of every VM over the trace: its life, gaps, usual and near-peak CPU.

    ``missed_ticks`` counts the trace's ticks between the VM's first and last
    one at which it has no row.  NaN measures are left out; a VM without any
    other value has no mean, peak or share.
    """
    def known(column: str) -> Column:
        return F.when(~F.isnan(column), F.col(column))

    # A VM has one row per tick, so its values are bounded by the trace's length.
    peak = F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY CASE WHEN NOT isnan(max_cpu) THEN max_cpu END)")
    profile = with_tick_index(parsed).groupBy("vm_id").agg(
        F.min("timestamp").alias("first_tick"), F.max("timestamp").alias("last_tick"),
        F.count_distinct("timestamp").alias("ticks"),
        (F.max("tick_index") - F.min("tick_index") + 1).alias("_span"),
        F.avg(known("avg_cpu")).alias("mean_cpu"), peak.alias("p95_max_cpu"),
        F.avg((known("avg_cpu") >= high).cast("double")).alias("hot_share"))
    return profile.select("vm_id", "first_tick", "last_tick", "ticks", (F.col("_span") - F.col("ticks")).alias(
        "missed_ticks"), "mean_cpu", "p95_max_cpu", "hot_share")


def first_ticks(indexed: DataFrame, n: int = 1500) -> DataFrame:
    """Rows of the first ``n`` ticks, whichever file holds them."""
    return indexed.where(F.col("tick_index") < n)


def sample_per_tick(indexed: DataFrame, n: int = 50, seed: int = 0) -> DataFrame:
    """Exactly ``min(n, rows)`` rows of every tick, uniformly without
    replacement, the same for the same seed.

    Rows are ranked per tick by a seeded hash of their file and line, which
    is a pseudo-random permutation independent of partitioning and file
    order.  The ``row_number() <= n`` filter lets Spark keep at most ``n``
    rows per tick in each task before the shuffle (``WindowGroupLimit``),
    so a tick's size never reaches one task.
    """
    order = F.xxhash64(F.lit(int(seed)), "file_name", "line_no")
    w = Window.partitionBy("tick_index").orderBy(order, "file_name", "line_no")
    return (indexed.withColumn("_draw", F.row_number().over(w))
            .where(F.col("_draw") <= n).drop("_draw"))


def rebase_time(indexed: DataFrame, base_time: int = 1777874400, step: int = 1) -> DataFrame:
    """``event_time = base_time + tick_index * step`` as a UTC timestamp, so
    consecutive ticks become consecutive steps and trace gaps vanish."""
    seconds = F.lit(int(base_time)) + F.col("tick_index") * F.lit(int(step))
    return indexed.withColumn("event_time", epoch_to_timestamp(seconds))


def tick_profile(indexed: DataFrame) -> DataFrame:
    """Per tick: rows, distinct VMs, mean of non-NaN ``avg_cpu`` and largest
    non-NaN ``max_cpu``."""
    def finite(c: str) -> Column:
        return F.when(~F.isnan(c), F.col(c))

    return (indexed.groupBy("timestamp", "tick_index")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("vm_id").alias("vms"),
                 F.avg(finite("avg_cpu")).alias("mean_avg_cpu"),
                 F.max(finite("max_cpu")).alias("max_max_cpu")))
