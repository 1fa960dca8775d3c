"""Brute-force batch model of the stream jobs' micro-batch and watermark rules.

Used only by the tests: every message is assigned to the micro-batch of its
arrival minute, each batch's watermark is the latest event time of the batches
before the previous one minus the delay, and the window rules are applied per
(reading, window) pair directly, with no streaming machinery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.codec import decode_value
from fleetscope.functions.timecols import epoch_to_timestamp


def readings_with_watermark(messages: DataFrame, delay_s: int = 30) -> tuple[DataFrame, object]:
    parsed = decode_value("value")
    rows = messages.select(
        "partition", "offset", "broker_time",
        F.floor(F.unix_micros("broker_time") / F.lit(60_000_000)).alias("slice"),
        epoch_to_timestamp(parsed.getField("event_time")).alias("event_time"),
        parsed.getField("vm_id").alias("vm_id"),
        parsed.getField("min_cpu").alias("min_cpu"),
        parsed.getField("max_cpu").alias("max_cpu"),
        parsed.getField("avg_cpu").alias("avg_cpu"),
    ).where(F.col("vm_id").isNotNull())
    per_slice = rows.groupBy("slice").agg(F.max("event_time").alias("slice_max"))
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -2)
    marks = per_slice.select(
        "slice", (F.max("slice_max").over(earlier) - F.expr(f"INTERVAL {delay_s} SECONDS")).alias("watermark"))
    final_wm = rows.agg(F.max("event_time")).first()[0]
    import datetime as dt
    final_wm = final_wm - dt.timedelta(seconds=delay_s) if final_wm else None
    return rows.join(marks, "slice"), final_wm


def window_pairs(rows: DataFrame, size_s: int, slide_s: int) -> DataFrame:
    n = size_s // slide_s
    timed = rows.where(F.col("event_time").isNotNull())
    s = F.unix_seconds("event_time")
    first = (F.floor(s / slide_s) * slide_s)
    expanded = timed.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    start = first - F.col("_k") * slide_s
    return (expanded.withColumn("window_start", F.timestamp_seconds(start))
            .withColumn("window_end", F.timestamp_seconds(start + size_s))
            .where(F.col("event_time") < F.col("window_end")))


def stream_moving_average(messages: DataFrame, size_s: int = 60, slide_s: int = 20) -> DataFrame:
    rows, final_wm = readings_with_watermark(messages)
    pairs = window_pairs(rows, size_s, slide_s)
    added = pairs.where(F.col("watermark").isNull() | (F.col("window_end") > F.col("watermark")))
    out = (added.groupBy("window_start", "window_end", "vm_id")
           .agg(F.avg("avg_cpu").alias("avg_cpu"), F.max("max_cpu").alias("max_cpu"),
                F.min("min_cpu").alias("min_cpu"), F.count(F.lit(1)).alias("record_count")))
    return out.where(F.col("window_end") <= F.lit(final_wm))


def stream_sample_hold(messages: DataFrame, size_s: int = 300, slide_s: int = 10) -> DataFrame:
    rows, final_wm = readings_with_watermark(messages)
    pairs = window_pairs(rows, size_s, slide_s)
    added = pairs.where(F.col("watermark").isNull() | (F.col("window_end") > F.col("watermark")))
    valued = F.when(F.col("avg_cpu").isNotNull(), F.struct("event_time", "avg_cpu"))
    out = (added.groupBy("window_start", "window_end", "vm_id")
           .agg(F.max(valued).alias("_b"), F.max("event_time").alias("last_event_time"))
           .select("window_start", "window_end", "vm_id",
                   F.coalesce(F.col("_b.avg_cpu"), F.lit(0.0)).alias("cpu_held"), "last_event_time"))
    return out.where(F.col("window_end") <= F.lit(final_wm))


def stream_pair_join(messages: DataFrame, prefix_len: int = 1, ordered: bool = True) -> DataFrame:
    rows, _ = readings_with_watermark(messages)
    kept = rows.where((F.unix_micros("event_time") > 0)
                      & (F.col("watermark").isNull() | (F.col("event_time") > F.col("watermark"))))
    if prefix_len:
        kept = kept.where(F.length("vm_id") >= prefix_len)
    b = F.floor(F.unix_seconds("event_time") / 10) * 10
    pre = F.substring("vm_id", 1, prefix_len) if prefix_len else F.lit("")
    a_side = kept.select(b.alias("ba"), pre.alias("pa"), F.col("vm_id").alias("vm_id_a"),
                         F.col("avg_cpu").alias("cpu_a"))
    b_side = kept.select(b.alias("bb"), pre.alias("pb"), F.col("vm_id").alias("vm_id_b"),
                         F.col("avg_cpu").alias("cpu_b"))
    rule = (F.col("vm_id_a") < F.col("vm_id_b")) if ordered else (F.col("vm_id_a") != F.col("vm_id_b"))
    j = a_side.join(b_side, (F.col("ba") == F.col("bb")) & (F.col("pa") == F.col("pb")) & rule)
    return j.select(F.timestamp_seconds("ba").alias("window_start"), "vm_id_a", "vm_id_b",
                    F.coalesce("cpu_a", F.lit(0.0)).alias("cpu_a"),
                    F.coalesce("cpu_b", F.lit(0.0)).alias("cpu_b"))


def stream_window_additions(messages: DataFrame, size_s: int = 60, slide_s: int = 20,
                            final_only: bool = True) -> DataFrame:
    """Moving-average values over the kept additions; with ``final_only``
    false, open windows are kept too (what an upserted table holds)."""
    rows, final_wm = readings_with_watermark(messages)
    pairs = window_pairs(rows, size_s, slide_s)
    added = pairs.where(F.col("watermark").isNull() | (F.col("window_end") > F.col("watermark")))
    out = (added.groupBy("window_start", "window_end", "vm_id")
           .agg(F.avg("avg_cpu").alias("avg_cpu"), F.max("max_cpu").alias("max_cpu"),
                F.min("min_cpu").alias("min_cpu"), F.count(F.lit(1)).alias("record_count")))
    return out.where(F.col("window_end") <= F.lit(final_wm)) if final_only else out


def stream_keyed_pairs(messages: DataFrame) -> DataFrame:
    rows, final_wm = readings_with_watermark(messages)
    added = window_pairs(rows, 10, 10).where(
        F.col("watermark").isNull() | (F.col("window_end") > F.col("watermark")))
    means = (added.groupBy("window_start", "window_end", "vm_id")
             .agg(F.coalesce(F.avg("avg_cpu"), F.lit(0.0)).alias("cpu"))
             .where((F.col("window_end") <= F.lit(final_wm)) & (F.length("vm_id") >= 1)))
    a = means.select(F.col("window_start").alias("wa"), F.col("vm_id").alias("vm_id_a"),
                     F.col("cpu").alias("cpu_a"))
    b = means.select(F.col("window_start").alias("wb"), F.col("vm_id").alias("vm_id_b"),
                     F.col("cpu").alias("cpu_b"))
    j = a.join(b, (F.col("wa") == F.col("wb")) & (F.col("vm_id_a") < F.col("vm_id_b"))
               & (F.substring("vm_id_a", 1, 1) == F.substring("vm_id_b", 1, 1)))
    return j.select(F.col("wa").alias("window_start"), "vm_id_a", "vm_id_b", "cpu_a", "cpu_b")


def stream_fleet_load(messages: DataFrame) -> DataFrame:
    rows, final_wm = readings_with_watermark(messages)
    added = window_pairs(rows, 60, 60).where(
        F.col("watermark").isNull() | (F.col("window_end") > F.col("watermark")))
    per_vm = (added.groupBy("window_start", "window_end", "vm_id")
              .agg(F.avg("avg_cpu").alias("m"), F.count(F.lit(1)).alias("n"), F.max("max_cpu").alias("p"))
              .where(F.col("window_end") <= F.lit(final_wm)))
    return (per_vm.groupBy(F.col("window_start").alias("minute"))
            .agg(F.count(F.lit(1)).alias("vms"), F.sum("n").alias("readings"),
                 F.avg("m").alias("fleet_cpu"), F.max("p").alias("peak_cpu")))
