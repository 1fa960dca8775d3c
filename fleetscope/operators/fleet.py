"""Fleet-level statistics over readings and messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.timecols import bucket_start, seconds_between, utc_day


def fleet_cpu_quantiles(readings: DataFrame, bucket="60 seconds",
                        quantiles=(0.5, 0.95, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate fleet-wide percentiles of ``avg_cpu`` per minute.

    ``percentile_approx`` keeps a mergeable sketch per task and minute, so
    the cost per minute is bounded however many readings it holds; with
    ``accuracy=10000`` the rank error is at most 0.01% of the readings.
    NaN readings are left out.
    """
    finite = readings.where(F.col("avg_cpu").isNotNull() & ~F.isnan("avg_cpu"))
    q = F.percentile_approx("avg_cpu", list(quantiles), accuracy)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return (finite.groupBy(bucket_start("event_time", bucket).alias("minute"))
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
            .select("minute", "readings", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]))


def active_vm_count(readings: DataFrame, bucket="60 seconds", rsd: float = 0.01) -> DataFrame:
    """Messages and approximate distinct reporting VMs per minute.

    HyperLogLog++ sketches (``approx_count_distinct``) merge across tasks in
    fixed memory per minute; ``rsd`` is the relative standard deviation.
    """
    timed = readings.where(F.col("event_time").isNotNull())
    return (timed.groupBy(bucket_start("event_time", bucket).alias("minute"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.approx_count_distinct("vm_id", rsd).alias("active_vms")))


def arrival_delay_quantiles(readings: DataFrame, bucket="60 seconds",
                            accuracy: int = 10000) -> DataFrame:
    """Delay of arrival behind event time, per arrival minute.

    ``readings`` needs ``broker_time`` and ``event_time``; the delay is in
    fractional seconds and may be negative (clock skew).
    """
    timed = (readings.where(F.col("event_time").isNotNull())
             .withColumn("_delay", seconds_between("broker_time", "event_time")))
    q = F.percentile_approx("_delay", [0.5, 0.99], accuracy)
    return (timed.groupBy(bucket_start("broker_time", bucket).alias("minute"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.max("_delay").alias("max_delay"),
                 F.count(F.when(F.col("_delay") > 30, True)).alias("over_30s"),
                 q.alias("_q"))
            .select("minute", "messages", "max_delay", "over_30s",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99")))


def vm_clock_skew(readings: DataFrame, skew_limit="10 seconds", late_limit="30 seconds",
                  accuracy: int = 10000) -> DataFrame:
    """Per VM: how far its messages arrive behind their event time.

    ``readings`` needs ``broker_time`` and ``event_time``.  A VM whose
    median delay exceeds ``skew_limit`` most likely runs a slow clock: its
    readings look late to the watermark and are silently dropped from the
    windows.  Returns messages, the smallest and the approximate median
    delay (seconds), the share later than ``late_limit`` and ``skewed``.
    """
    from fleetscope.functions.timecols import duration_seconds

    timed = (readings.where(F.col("event_time").isNotNull())
             .withColumn("_delay", seconds_between("broker_time", "event_time")))
    late = duration_seconds(late_limit)
    out = (timed.groupBy("vm_id")
           .agg(F.count(F.lit(1)).alias("messages"),
                F.min("_delay").alias("min_delay"),
                F.percentile_approx("_delay", 0.5, accuracy).alias("p50_delay"),
                F.avg(F.when(F.col("_delay") > late, 1.0).otherwise(0.0)).alias("late_share")))
    return out.withColumn("skewed", F.col("p50_delay") > F.lit(duration_seconds(skew_limit)))


def hold_fill_share(held: DataFrame, slide="10 seconds") -> DataFrame:
    """Per VM: windows from its first to its last, those without any reading,
    and their share.

    A window without a reading has no row in ``held``; a chart falls back to
    the fill value there.  A high share means the hold window is too short for
    the VM's reporting interval.
    """
    from fleetscope.functions.timecols import duration_seconds

    first, last = F.unix_micros(F.min("window_start")), F.unix_micros(F.max("window_start"))
    step = int(duration_seconds(slide) * 1_000_000)
    return (held.groupBy("vm_id")
            .agg(((last - first) / step + 1).cast("bigint").alias("windows"), F.count("*").alias("_present"))
            .select("vm_id", "windows", (F.col("windows") - F.col("_present")).alias("filled_windows"))
            .withColumn("fill_share", F.col("filled_windows") / F.col("windows")))


def fleet_load_series(readings: DataFrame, bucket="60 seconds") -> DataFrame:
    """Fleet CPU per minute: the mean over VMs of each VM's mean (every VM
    weighs the same), reporting VMs, readings and the peak ``max_cpu``.

    Two partial aggregations, per (minute, VM) then per minute; a VM that
    floods the feed collapses to one row per task in the first.
    """
    per_vm = (readings.groupBy(bucket_start("event_time", bucket).alias("minute"), "vm_id")
              .agg(F.avg("avg_cpu").alias("vm_mean"),
                   F.count(F.lit(1)).alias("n"),
                   F.max("max_cpu").alias("vm_peak")))
    return (per_vm.groupBy("minute")
            .agg(F.count(F.lit(1)).alias("vms"),
                 F.sum("n").alias("readings"),
                 F.avg("vm_mean").alias("fleet_cpu"),
                 F.max("vm_peak").alias("peak_cpu")))


def vm_daily_rollup(readings: DataFrame) -> DataFrame:
    """Per UTC day and VM: readings, mean, peak and floor CPU, first and
    last reading time."""
    return (readings.groupBy(utc_day("event_time").alias("day"), "vm_id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg("avg_cpu").alias("avg_cpu"),
                 F.max("max_cpu").alias("max_cpu"),
                 F.min("min_cpu").alias("min_cpu"),
                 F.min("event_time").alias("first_seen"),
                 F.max("event_time").alias("last_seen")))


def top_talkers(readings: DataFrame, k: int = 10) -> DataFrame:
    """The k VMs sending the most messages and their share of all keyed
    messages (ties by ``vm_id``).

    Counting per VM is a partial aggregation, so the flooding VM this
    report looks for costs one row per task; the total is a scalar
    subquery evaluated once.
    """
    per_vm = readings.groupBy("vm_id").agg(F.count(F.lit(1)).alias("messages"))
    total = readings.select(F.count(F.lit(1))).scalar()
    order = [F.col("messages").desc(), F.col("vm_id").asc()]
    top = per_vm.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "vm_id", "messages", (F.col("messages") / total).alias("share"))


def reporting_gaps(readings: DataFrame, max_gap="300 seconds", chunk="1 day") -> DataFrame:
    """Silences longer than ``max_gap`` between consecutive distinct reading
    times of each VM.

    Consecutive times are found per (VM, time chunk) so no task holds more
    than one chunk of one VM, however much that VM sends.  The first time
    of a chunk takes its predecessor from the last time of the VM's
    previous non-empty chunk, found over the small per-chunk summary.
    """
    from fleetscope.functions.timecols import duration_seconds

    limit = duration_seconds(max_gap)
    times = (readings.select("vm_id", "event_time").distinct()
             .withColumn("_chunk", bucket_start("event_time", chunk)))
    inner = Window.partitionBy("vm_id", "_chunk").orderBy("event_time")
    within = times.withColumn("_prev", F.lag("event_time").over(inner))
    summary = times.groupBy("vm_id", "_chunk").agg(F.max("event_time").alias("_chunk_last"))
    prev_chunk = summary.select(
        "vm_id", "_chunk",
        F.lag("_chunk_last").over(Window.partitionBy("vm_id").orderBy("_chunk")).alias("_carry"))
    linked = (within.join(prev_chunk, ["vm_id", "_chunk"], "left")
              .select("vm_id", "event_time",
                      F.coalesce("_prev", "_carry").alias("gap_start")))
    gaps = linked.where(F.col("gap_start").isNotNull()).select(
        "vm_id", "gap_start", F.col("event_time").alias("gap_end"),
        seconds_between("event_time", "gap_start").alias("gap_seconds"))
    return gaps.where(F.col("gap_seconds") > limit)


def cpu_anomaly_flags(readings: DataFrame, lookback="3600 seconds", min_history: int = 20,
                      z_limit: float = 3.0) -> DataFrame:
    """Readings far from their own VM's trailing behaviour.

    Baseline of a reading at t: the VM's non-NaN ``avg_cpu`` values in
    ``[t - lookback, t)``.  Flagged when there are at least ``min_history``
    of them, their population standard deviation is positive and
    ``|x - mean| / std > z_limit``.

    Readings are first reduced to one row per VM and event time, so a VM that
    reports many times a second costs no more than one that reports once.
    These rows are processed per (VM, lookback-wide chunk): each is placed in
    its own chunk and copied into the next one as history, so no task ever
    holds more than two lookbacks of one VM.  A baseline is the last part of the
    previous chunk, whose rows are moved one lookback on, and the first part of
    its own.  Both are running totals, so the work grows with the rows alone.
    Spreads are summed around the
    chunk's median, which keeps small deviations next to large values, and
    the baseline's least and greatest value tell whether it is constant.
    """
    from fleetscope.functions.timecols import duration_seconds

    span_us = int(duration_seconds(lookback) * 1_000_000)
    moments = (readings.where(F.col("avg_cpu").isNotNull() & ~F.isnan("avg_cpu"))
               .groupBy("vm_id", "event_time")
               .agg(F.collect_list("avg_cpu").alias("_values"), F.count("*").alias("_n"),
                    F.avg("avg_cpu").alias("_m"), F.var_pop("avg_cpu").alias("_v"),
                    F.min("avg_cpu").alias("_low"), F.max("avg_cpu").alias("_high"))
               .withColumn("_us", F.unix_micros("event_time")))
    chunk = F.floor(F.col("_us") / F.lit(span_us)).cast("long")
    own = moments.withColumn("_chunk", chunk)
    carried = (moments.withColumn("_chunk", chunk + 1).withColumn("_us", F.col("_us") + span_us)
               .withColumn("_values", F.lit(None).cast("array<double>")))
    whole = Window.partitionBy("vm_id", "_chunk")
    earlier = whole.orderBy("_us").rangeBetween(Window.unboundedPreceding, -1)
    carried_on = whole.orderBy(F.desc("_us")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    is_own = F.col("_values").isNotNull()
    offset = F.col("_m") - F.col("_center")

    def total(name: str) -> Column:
        return (F.coalesce(F.sum(F.when(is_own, F.col(name))).over(earlier), F.lit(0))
                + F.coalesce(F.sum(F.when(~is_own, F.col(name))).over(carried_on), F.lit(0)))

    def extreme(name: str, of, over_both) -> Column:
        return over_both(of(F.when(is_own, F.col(name))).over(earlier),
                         of(F.when(~is_own, F.col(name))).over(carried_on))

    stats = (own.unionByName(carried)
             .withColumn("_center", F.percentile_approx("_m", 0.5).over(whole))
             .withColumn("_d", F.col("_n") * offset)
             .withColumn("_d2", F.col("_n") * (F.col("_v") + offset * offset))
             .select("event_time", "vm_id", "_values", "_center", total("_n").alias("_count"),
                     total("_d").alias("_s1"), total("_d2").alias("_s2"),
                     extreme("_low", F.min, F.least).alias("_least"),
                     extreme("_high", F.max, F.greatest).alias("_most")))
    mean = F.col("_s1") / F.col("_count")
    flagged = (stats.where(F.col("_values").isNotNull() & (F.col("_count") >= min_history)
                           & (F.col("_least") < F.col("_most")))
               .select("event_time", "vm_id", F.explode("_values").alias("avg_cpu"),
                       (F.col("_center") + mean).alias("baseline_mean"),
                       F.sqrt(F.greatest(F.col("_s2") / F.col("_count") - mean * mean, F.lit(0.0)))
                       .alias("baseline_std"))
               .where(F.col("baseline_std") > 0))
    z = (F.col("avg_cpu") - F.col("baseline_mean")) / F.col("baseline_std")
    return flagged.withColumn("z", z).where(F.abs("z") > F.lit(float(z_limit)))


def pair_cpu_correlation(readings: DataFrame, bucket="60 seconds", prefix_len: int = 1,
                         min_buckets: int = 10) -> DataFrame:
    """Pearson correlation of two VMs' per-bucket mean CPU, for VM pairs
    sharing an id prefix, over the buckets where both report.

    Per-bucket means come from a partial aggregation; the pairing joins on
    (bucket, prefix) like the pair join.  NULL when either series is
    constant over the shared buckets.
    """
    means = (readings.where(F.col("avg_cpu").isNotNull() & ~F.isnan("avg_cpu"))
             .groupBy(bucket_start("event_time", bucket).alias("bucket"), "vm_id")
             .agg(F.avg("avg_cpu").alias("cpu")))
    if prefix_len > 0:
        means = means.where(F.length("vm_id") >= prefix_len)

    def side(s: str) -> DataFrame:
        prefix = F.substring("vm_id", 1, prefix_len) if prefix_len > 0 else F.lit("")
        return means.select(F.col("bucket").alias(f"bucket_{s}"), prefix.alias(f"prefix_{s}"),
                            F.col("vm_id").alias(f"vm_id_{s}"), F.col("cpu").alias(f"cpu_{s}"))

    a, b = side("a"), side("b")
    joined = a.join(b, (F.col("bucket_a") == F.col("bucket_b"))
                    & (F.col("prefix_a") == F.col("prefix_b"))
                    & (F.col("vm_id_a") < F.col("vm_id_b")))
    stats = (joined.groupBy("vm_id_a", "vm_id_b")
             .agg(F.count(F.lit(1)).alias("buckets"),
                  F.covar_pop("cpu_a", "cpu_b").alias("_covar"),
                  F.stddev_pop("cpu_a").alias("_std_a"), F.stddev_pop("cpu_b").alias("_std_b"),
                  F.min("cpu_a").alias("_min_a"), F.max("cpu_a").alias("_max_a"),
                  F.min("cpu_b").alias("_min_b"), F.max("cpu_b").alias("_max_b")))

    def is_constant(side: str) -> Column:
        # Means of equal readings may differ in their last bits.
        low, high = F.col(f"_min_{side}"), F.col(f"_max_{side}")
        return high - low <= 1e-12 * F.greatest(F.abs(low), F.abs(high))

    constant = is_constant("a") | is_constant("b")
    # The division is done here, as corr() fails under ANSI mode when a series has no spread.
    correlation = F.try_divide("_covar", F.col("_std_a") * F.col("_std_b"))
    return (stats.where(F.col("buckets") >= min_buckets)
            .select("vm_id_a", "vm_id_b", "buckets",
                    F.when(~constant, correlation).alias("correlation")))
