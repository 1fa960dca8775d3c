"""Event-time window aggregates: moving averages and sample-and-hold.

All windows are epoch-aligned and half-open ``[start, start + size)``;
starts are multiples of ``slide``.  A window without readings has no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.timecols import bucket_start, duration_seconds


def _seconds_text(value) -> str:
    seconds = duration_seconds(value)
    return f"{int(seconds)} seconds" if seconds == int(seconds) else f"{seconds} seconds"


def _flatten(grouped: DataFrame, key: str, *cols: str) -> DataFrame:
    return grouped.select(F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"), key, *cols)


def moving_average(readings: DataFrame, size="60 seconds", slide="20 seconds",
                   time_col: str = "event_time", key: str = "vm_id") -> DataFrame:
    """Per VM and sliding window: mean of ``avg_cpu``, peak of ``max_cpu``,
    floor of ``min_cpu`` and the number of readings.

    NULL measures are ignored by the mean, max and min but counted in
    ``record_count``; a NaN makes the mean NaN and is the largest value for
    max and min.  Works on batch and streaming input alike.  The window
    expansion (``size / slide`` copies of each reading) runs inside the
    map-side partial aggregation, so only one row per (window, VM) and task
    is shuffled and a VM that floods the feed does not skew the job.
    """
    window = F.window(time_col, _seconds_text(size), _seconds_text(slide))
    grouped = (readings.where(F.col(time_col).isNotNull())
               .groupBy(window.alias("window"), key)
               .agg(F.avg("avg_cpu").alias("avg_cpu"),
                    F.max("max_cpu").alias("max_cpu"),
                    F.min("min_cpu").alias("min_cpu"),
                    F.count(F.lit(1)).alias("record_count")))
    return _flatten(grouped, key, "avg_cpu", "max_cpu", "min_cpu", "record_count")


def _latest_valued(time_col: str, value_col: str) -> Column:
    """Struct ``(t, v)`` of a reading with a value; its max is the latest
    reading, ties broken by the larger value (NaN largest)."""
    return F.when(F.col(value_col).isNotNull(),
                  F.struct(F.col(time_col).alias("t"), F.col(value_col).alias("v")))


def sample_hold(readings: DataFrame, size="300 seconds", slide="10 seconds",
                fill: float = 0.0, time_col: str = "event_time", key: str = "vm_id",
                value_col: str = "avg_cpu", with_fill_flag: bool = False) -> DataFrame:
    """Last known value per VM and window: a forward fill bounded by ``size``.

    ``cpu_held`` is the value of the window's latest reading with a
    non-NULL value (ties: larger value, NaN largest), else ``fill``;
    ``last_event_time`` is the latest reading of any kind, so it may be
    later than the held value.  ``slide=None`` gives tumbling windows.

    Batch input with ``size`` a multiple of ``slide`` is aggregated in two
    partial-aggregation steps: first per VM and ``slide``-wide bucket, then
    each bucket summary is spread over the ``size / slide`` windows that
    contain it.  Only the bucket summaries are multiplied, never the
    readings.  They are dealt by VM before that, so the windows are completed
    where they are made and no copy is shuffled; a VM has one summary a bucket
    however much it sends, so hot VMs stay cheap.
    Streaming input uses the one-step form, which Spark's state store keeps
    per window.  ``with_fill_flag`` adds ``filled``: true when the window
    holds no valued reading and ``cpu_held`` is the fill.
    """
    if slide is None:
        window = F.window(time_col, _seconds_text(size))
        two_step = False
    else:
        window = F.window(time_col, _seconds_text(size), _seconds_text(slide))
        ratio = duration_seconds(size) / duration_seconds(slide)
        two_step = (not readings.isStreaming) and ratio > 1 and ratio == int(ratio)

    base = readings.where(F.col(time_col).isNotNull())
    if two_step:
        # Within a bucket two readings may share a time, so the latest
        # valued one is a struct max (ties: larger value).  Across buckets
        # the candidates' times differ, so the spread step can use max_by,
        # which hash-aggregates where a struct max would sort.
        buckets = (base.groupBy(bucket_start(time_col, slide).alias("bucket"), key)
                   .agg(F.max(time_col).alias("last_t"),
                        F.max(_latest_valued(time_col, value_col)).alias("best"))
                   .repartition(key))
        slide_us, size_us = (int(duration_seconds(x) * 1_000_000) for x in (slide, size))
        steps_back = F.explode(F.array(*[F.lit(k * slide_us) for k in range(int(ratio))]))
        # Unlike F.window, explode lets the aggregation use how the rows are dealt.
        grouped = (buckets.select("*", steps_back.alias("back"))
                   .withColumn("window_us", F.unix_micros("bucket") - F.col("back"))
                   .groupBy("window_us", key)
                   .agg(F.max("last_t").alias("last_t"),
                        F.max_by(F.col("best.v"), F.col("best.t")).alias("held_value"))
                   .withColumn("window", F.struct(F.timestamp_micros("window_us").alias("start"),
                                                  F.timestamp_micros(F.col("window_us") + size_us).alias("end"))))
    else:
        grouped = (base.groupBy(window.alias("window"), key)
                   .agg(F.max(time_col).alias("last_t"),
                        F.max(_latest_valued(time_col, value_col)).alias("best"))
                   .select("window", key, "last_t", F.col("best.v").alias("held_value")))
    held = grouped.select(
        "window", key,
        F.coalesce(F.col("held_value"), F.lit(float(fill))).alias("cpu_held"),
        F.col("last_t").alias("last_event_time"),
        F.col("held_value").isNull().alias("filled"))
    extra = ("filled",) if with_fill_flag else ()
    return _flatten(held, key, "cpu_held", "last_event_time", *extra)


def sample_hold_tumbling(readings: DataFrame, size="30 seconds", fill: float = 0.0,
                         time_col: str = "event_time", key: str = "vm_id") -> DataFrame:
    """Tumbling form of :func:`sample_hold`: bridges no reporting gaps."""
    return sample_hold(readings, size=size, slide=None, fill=fill, time_col=time_col, key=key)
