"""Tables that a stream appends to while other jobs merge, correct and expire them.

A stream writes its batches to ``path/day=/batch_id=`` and never touches them
again.  Rewritten days go to ``path_merged/day=/version=``.  Which of both count
is stated by the latest complete version in ``path_versions``: one small file that
takes effect in one step.  A job that stops before that step has changed nothing,
and running it again starts from the same rows.

Files that a version has replaced stay where they are, so running reads go on.
:func:`replaced_paths` lists them for the store's clean-up.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.timecols import utc_day
from fleetscope.sinks.tables import is_complete, write_partitioned
from fleetscope.sources.tables import read_stored

#: Rows per file of a merged day.
ROWS_PER_FILE = 1_000_000
VERSION_DDL = "day date, version int, through_batch bigint"


@dataclass(frozen=True)
class Version:
    """Merged days with the last batch in them; days up to ``expired`` are gone."""

    number: int = 0
    expired: dt.date | None = None
    days: dict[dt.date, tuple[int, int]] = field(default_factory=dict)


def _numbers(spark: SparkSession, path: str) -> list[int]:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}_versions")
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(int(f.getPath().getName()) for f in files.listStatus(folder)) if files.exists(folder) else []


def current_version(spark: SparkSession, path: str) -> Version:
    for number in reversed(_numbers(spark, path)):
        if is_complete(spark, f"{path}_versions/{number}"):
            # One row per stored day, and one without a version for the last expired day.
            rows = read_stored(spark, f"{path}_versions/{number}", VERSION_DDL).collect()
            return Version(number, max((r.day for r in rows if r.version is None), default=None),
                           {r.day: (r.version, r.through_batch) for r in rows if r.version is not None})
    return Version()


def read_versioned(spark: SparkSession, path: str, schema: str, key: Sequence[str] = ()) -> DataFrame:
    """The table's rows with their ``day`` and ``batch_id``.

    With a ``key``, only its latest row counts, so a stream can write changed rows
    without looking for the ones they replace.  Both filters are on partition
    columns, so replaced files are not opened.
    """
    version = current_version(spark, path)
    live = read_stored(spark, path, f"{schema}, day date, batch_id bigint")
    merged = read_stored(spark, f"{path}_merged", f"{schema}, batch_id bigint, day date, version int")
    in_version = F.lit(False)
    for day, (number, through) in version.days.items():
        live = live.where((F.col("day") != F.lit(day)) | (F.col("batch_id") > through))
        in_version = in_version | ((F.col("day") == F.lit(day)) & (F.col("version") == number))
    rows = live.unionByName(merged.where(in_version).drop("version"))
    if version.expired:
        rows = rows.where(F.col("day") > F.lit(version.expired))
    if key:
        rows = (rows.groupBy(*key).agg(F.max_by(F.struct(*rows.columns), "batch_id").alias("latest"))
                .select("latest.*"))
    return rows


def last_batch(spark: SparkSession, path: str) -> int:
    """The latest batch that left rows; -1 without one."""
    latest = read_stored(spark, path, "batch_id bigint").agg(F.max("batch_id")).first()[0]
    return -1 if latest is None else latest


def replace_days(spark: SparkSession, path: str, rows: DataFrame, through_batch: int,
                 expired: dt.date | None = None) -> None:
    """Make ``rows`` the whole content of their days, up to and with ``through_batch``.

    ``rows`` has the columns of :func:`read_versioned`.  Each day gets as many files
    as its rows call for.
    """
    before = current_version(spark, path)
    number = max([0, *_numbers(spark, path)]) + 1
    files = {r.day: -(-r.n // ROWS_PER_FILE) for r in rows.groupBy("day").agg(F.count("*").alias("n")).collect()}
    if files:
        files_of = F.create_map(*[F.lit(x) for pair in files.items() for x in pair])
        file = F.pmod(F.xxhash64(*rows.columns), files_of[F.col("day")])
        dealt = rows.withColumn("version", F.lit(number)).repartition(sum(files.values()), "day", file)
        write_partitioned(dealt, f"{path}_merged", ("day", "version"))
    expired = max((d for d in (expired, before.expired) if d), default=None)
    days = before.days | {day: (number, through_batch) for day in files}
    entries = [(day, *place) for day, place in days.items() if not expired or day > expired]
    entries += [(expired, None, None)] if expired else []
    spark.createDataFrame(entries, VERSION_DDL).coalesce(1).write.parquet(f"{path}_versions/{number}")


def maintain(spark: SparkSession, path: str, schema: str, time_col: str, retention: dt.timedelta = dt.timedelta(30),
             key: Sequence[str] = (), ended: bool = False) -> None:
    """Merge the small files of each day with new batches, and expire old days.

    A day expires when it ends at or before the latest ``time_col`` minus
    ``retention``.  The latest batch may still be written or repeated, so it is left
    for the next time unless the stream has ``ended``.  Days without new batches are
    not read.
    """
    rows = read_versioned(spark, path, schema, key)
    latest = rows.agg(F.max(F.unix_micros(time_col))).first()[0]
    if latest is None:
        return
    horizon = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=latest) - retention
    expired = horizon.date() - dt.timedelta(1)
    through = last_batch(spark, path) - (not ended)
    version = current_version(spark, path)
    # Both columns are in the folders' names, so no file's rows are read.
    new = (read_stored(spark, path, "day date, batch_id bigint")
           .where((F.col("batch_id") <= through) & (F.col("day") > F.lit(expired)))
           .groupBy("day").agg(F.max("batch_id").alias("batch")).collect())
    days = [r.day for r in new if r.batch > version.days.get(r.day, (0, -1))[1]]
    if days or version.expired != expired:
        chosen = rows.where(F.col("day").isin(days) & (F.col("batch_id") <= through)) if days else rows.limit(0)
        replace_days(spark, path, chosen.select(*rows.columns), through, expired)


def correct_rows(spark: SparkSession, path: str, schema: str, corrected: DataFrame, key: Sequence[str],
                 time_col: str) -> None:
    """Put ``corrected`` rows in the place of those with the same ``key``.

    Only their days are written anew; all other rows stay as they are.  The stream
    that fills the table must not be running.
    """
    corrected = corrected.withColumn("day", utc_day(time_col))
    days = [r.day for r in corrected.select("day").distinct().collect()]
    if not days:
        return
    through = last_batch(spark, path)
    stored = read_versioned(spark, path, schema).where(F.col("day").isin(days))
    rows = stored.join(corrected.select(*key), list(key), "left_anti").unionByName(
        corrected.withColumn("batch_id", F.lit(through).cast("bigint")))
    replace_days(spark, path, rows.select(*stored.columns), through)


def replaced_paths(spark: SparkSession, path: str) -> DataFrame:
    """``day, batch_id`` of the stream's partitions that the current version has replaced."""
    version = current_version(spark, path)
    replaced = F.lit(False) if not version.expired else F.col("day") <= F.lit(version.expired)
    for day, (_, through) in version.days.items():
        replaced = replaced | ((F.col("day") == F.lit(day)) & (F.col("batch_id") <= through))
    return read_stored(spark, path, "day date, batch_id bigint").where(replaced).distinct()
