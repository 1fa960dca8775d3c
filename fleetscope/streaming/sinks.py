"""Idempotent ``foreachBatch`` sinks.

A micro-batch may run twice: after a failure, or when a query stops while
its output is being written and restarts from the checkpoint.  Every sink
here makes the second run replace the first run's output instead of adding
to it, and lets write errors propagate so that a failed batch stops the
query rather than being skipped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.timecols import utc_day
from fleetscope.sinks.tables import with_day, write_partitioned
from fleetscope.sources.tables import read_stored

BATCH_COLUMN = "batch_id"

#: Rows per output file of a micro-batch.  Each file is written by one task, so a
#: large batch needs several for its time not to grow with its rows.
ROWS_PER_FILE = 100_000


def _persisted(fn: Callable[[DataFrame, int], None],
               only_writes: bool = False) -> Callable[[DataFrame, int], None]:
    """Run ``fn`` on a persisted batch and skip empty batches.

    The batch is computed once (its count fills the cache).  If ``fn``
    ``only_writes`` the batch, it gets ``ceil(rows / ROWS_PER_FILE)``
    partitions, so small batches do not leave one small file per state
    partition.  Any other work keeps the batch's own partitions.

    A query with a single state partition leaves one file anyway, and none for
    an empty batch.  What ``only_writes`` then gets the batch as it is, which
    saves the job that counts it.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        if only_writes and batch.sparkSession.conf.get("spark.sql.shuffle.partitions") == "1":
            fn(batch, batch_id)
            return
        batch = batch.persist()
        try:
            rows = batch.count()
            if rows:
                fn(batch.coalesce(-(-rows // ROWS_PER_FILE)) if only_writes else batch, batch_id)
        finally:
            batch.unpersist()
    return run


def day_table_sink(path: str, time_col: str, day_col: str = "day") -> Callable[[DataFrame, int], None]:
    """Append each non-empty micro-batch to a table partitioned by the UTC
    day of ``time_col`` and by batch id; a replayed batch overwrites its own
    ``(day, batch_id)`` partitions."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(utc_day(time_col).alias(day_col), *batch.columns,
                            F.lit(batch_id).cast("long").alias(BATCH_COLUMN))
        write_partitioned(rows, path, (day_col, BATCH_COLUMN))
    return _persisted(write, only_writes=True)


def batch_table_sink(path: str) -> Callable[[DataFrame, int], None]:
    """Append each non-empty micro-batch partitioned by batch id only."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        write_partitioned(rows, path, (BATCH_COLUMN,))
    return _persisted(write, only_writes=True)


def split_sink(valid_path: str, rejects_path: str, time_col: str,
               flag: str = "valid") -> Callable[[DataFrame, int], None]:
    """Write rows flagged valid to a day-partitioned table and the others to
    a quarantine, both keyed by batch id for replay safety."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            # One pass counts both parts and fills the cache they are written from.
            valid, rejected = batch.agg(F.count_if(flag), F.count_if(~F.col(flag))).first()
            rows = batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
            if valid:
                kept = with_day(rows.where(F.col(flag)).drop(flag, "reason"), time_col)
                write_partitioned(kept.coalesce(-(-valid // ROWS_PER_FILE)), valid_path, ("day", BATCH_COLUMN))
            if rejected:
                write_partitioned(rows.where(~F.col(flag)).drop(flag).coalesce(-(-rejected // ROWS_PER_FILE)),
                                  rejects_path, (BATCH_COLUMN,))
        finally:
            batch.unpersist()
    return write


def archive_sink(path: str, schema: str) -> Callable[[DataFrame, int], None]:
    """Append broker records by day of ``broker_time``, each (partition, offset) once.

    Only a batch that goes back behind the latest archived offset of a partition can
    hold a record that is handed over again.  Such a record has its first day, so
    the stored offsets of the batch's days, from its lowest one on, are compared.
    """
    table = day_table_sink(path, "broker_time")
    # The last batch of this run, and the latest archived offset of each partition.
    last_batch, latest = -1, {}

    def ends(rows: DataFrame) -> list:
        return rows.groupBy("partition").agg(F.min("offset").alias("first"), F.max("offset").alias("last")).collect()

    def write(batch: DataFrame, batch_id: int) -> None:
        nonlocal last_batch, latest
        if last_batch < 0 or batch_id <= last_batch:
            stored = read_stored(batch.sparkSession, path, f"partition int, offset bigint, {BATCH_COLUMN} bigint")
            latest = {r.partition: r.last for r in ends(stored.where(F.col(BATCH_COLUMN) != batch_id))}
        offsets = ends(batch)
        new = batch.dropDuplicates(["partition", "offset"])
        if any(r.first <= latest.get(r.partition, -1) for r in offsets):
            new = unseen(new, batch_id)
        table(new.select(*batch.columns), batch_id)
        latest |= {r.partition: max(r.last, latest.get(r.partition, -1)) for r in offsets}
        last_batch = batch_id

    def unseen(batch: DataFrame, batch_id: int) -> DataFrame:
        days = [row[0] for row in batch.select(utc_day("broker_time")).distinct().collect()]
        lowest = batch.agg(F.min("offset")).first()[0]
        stored = (read_stored(batch.sparkSession, path, f"{schema}, {BATCH_COLUMN} bigint")
                  .where(F.col("day").isin(days) & (F.col("offset") >= lowest) & (F.col(BATCH_COLUMN) != batch_id)))
        return batch.join(stored.select("partition", "offset"), ["partition", "offset"], "left_anti")
    return _persisted(write)


def _read_if_present(spark, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        text = str(exc)
        if "PATH_NOT_FOUND" in text or "does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text:
            return None
        raise


def late_rows_sink(late_path: str, marks_path: str, counts_path: str, size="60 seconds",
                   slide="20 seconds", delay="30 seconds") -> Callable[[DataFrame, int], None]:
    """Report the readings a sliding-window aggregation discards as late.

    The watermark that drops a batch's late rows is the latest event time of
    the batches before the previous one, minus ``delay``.  Every batch, empty
    ones included, records the running latest event time under its own batch
    id, so batch N reads two rows, however long the stream has run; a replay
    rewrites its own entry.  A reading is late when even its last window ends at or before
    the watermark.  Per batch, the late readings and their count are
    written, keyed by batch id.
    """
    from fleetscope.functions.timecols import bucket_start, duration_seconds

    size_s = duration_seconds(size)
    delay_s = duration_seconds(delay)
    # The marks of this run's last batches; after a restart they are read.
    known: dict[int, dt.datetime | None] = {}

    def latest_event(spark: SparkSession, batch_id: int) -> dt.datetime | None:
        if batch_id < 0:
            return None
        if batch_id in known:
            return known[batch_id]
        mark = _read_if_present(spark, f"{marks_path}/{BATCH_COLUMN}={batch_id}")
        if mark is None:
            raise RuntimeError(f"no watermark record for micro-batch {batch_id}")
        return mark.first()["running_max"]

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            earlier_max, late_max = latest_event(spark, batch_id - 1), latest_event(spark, batch_id - 2)
            watermark = None
            if late_max is not None:
                watermark = late_max - dt.timedelta(seconds=delay_s)
            last_end = bucket_start("event_time", slide) + F.expr(f"INTERVAL {int(size_s)} SECONDS")
            mark = F.lit(watermark).cast("timestamp")
            is_late = last_end <= mark
            batch_max, dropped = batch.agg(F.max("event_time"), F.count_if(is_late)).first()
            if dropped:
                late = batch.where(is_late).select(
                    "partition", "offset", "event_time", "vm_id", mark.alias("watermark"),
                    F.lit(batch_id).cast("long").alias(BATCH_COLUMN))
                write_partitioned(late.coalesce(-(-dropped // ROWS_PER_FILE)), late_path, (BATCH_COLUMN,))
            running = max((t for t in (earlier_max, batch_max) if t is not None), default=None)
            row = spark.range(0, 1, 1, 1).select(F.lit(batch_id).cast("long").alias(BATCH_COLUMN))
            counts = row.select(BATCH_COLUMN, mark.alias("watermark"), F.lit(dropped).cast("long").alias("dropped"))
            write_partitioned(counts, counts_path, (BATCH_COLUMN,))
            write_partitioned(row.select(BATCH_COLUMN, F.lit(running).cast("timestamp").alias("running_max")),
                              marks_path, (BATCH_COLUMN,))
            known.pop(batch_id - 2, None)
            known[batch_id] = running
        finally:
            batch.unpersist()
    return run


def pairing_sink(path: str, prefix_len: int = 1, splits: int = 1) -> Callable[[DataFrame, int], None]:
    """Pair the per-bucket VM means a micro-batch closes and store the pairs.

    An append-mode aggregation emits all of a bucket's VMs in the batch in
    which the watermark passes the bucket's end, so pairing within one
    batch sees every VM of every bucket it holds and each key once.  Where
    many VMs share a prefix, more ``splits`` spread a bucket over as many tasks.
    """
    from fleetscope.operators.pairs import pair_bucket_means

    table = day_table_sink(path, "window_start")

    def write(batch: DataFrame, batch_id: int) -> None:
        table(pair_bucket_means(batch, prefix_len, splits=splits), batch_id)
    return _persisted(write)


def fleet_load_sink(path: str) -> Callable[[DataFrame, int], None]:
    """Roll the per-VM minutes a micro-batch closes up to fleet load.

    An append-mode aggregation emits every VM of a minute in the batch in
    which the watermark passes the minute's end, so each minute is rolled
    up exactly once, from all of its VMs.
    """
    table = day_table_sink(path, "minute")

    def write(batch: DataFrame, batch_id: int) -> None:
        rollup = (batch.groupBy(F.col("window.start").alias("minute"))
                  .agg(F.count(F.lit(1)).alias("vms"),
                       F.sum("n").alias("readings"),
                       F.avg("vm_mean").alias("fleet_cpu"),
                       F.max("vm_peak").alias("peak_cpu")))
        table(rollup, batch_id)
    return write
