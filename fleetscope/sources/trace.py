"""Historical CPU traces stored as gzip CSV files."""

from __future__ import annotations

import fnmatch
import gzip
import io
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Lines of an unpacked file that are held at a time.
LINES_HELD = 50_000


def glob_regex(glob: str) -> str:
    """A regular expression matching exactly the names ``glob`` matches.

    Anchored at the start, because ``rlike`` searches for a match anywhere
    in the name; the translation already anchors the end.
    """
    return "^" + fnmatch.translate(glob)


def _require_rows(df: DataFrame, what: str) -> None:
    if df.isEmpty():
        raise FileNotFoundError(f"no trace file matches {what}")


def scan_trace_lines(lines: DataFrame, glob: str = "*.csv.gz", header: bool = True,
                     check: bool = True) -> DataFrame:
    """Lines of every trace file whose name matches ``glob``.

    ``lines`` holds ``(file_name, line_no, line)``.  With ``header`` the
    first line of each file (``line_no`` 0) is dropped, whatever it holds;
    every other line is kept as stored, empty lines and carriage returns
    included.  Raises when no file matches.
    """
    matched = lines.where(F.col("file_name").rlike(glob_regex(glob)))
    if check:
        _require_rows(matched.select("file_name"), repr(glob))
    if header:
        matched = matched.where(F.col("line_no") > 0)
    return matched.select("file_name", "line_no", "line")


def read_trace_files(spark: SparkSession, folder: str, glob: str = "*.csv.gz",
                     header: bool = True) -> DataFrame:
    """Read gzip CSV trace files as ``(file_name, line_no, line)``.

    Gzip is not splittable, so each file is read front to back by one task
    and ``monotonically_increasing_id`` runs consecutively through it; the
    line number is that id minus the file's smallest id.  Raises when no
    file matches ``glob``.
    """
    raw = (spark.read.option("pathGlobFilter", glob)
           .option("lineSep", "\n")
           .text(folder))
    if not raw.inputFiles():
        raise FileNotFoundError(f"no trace file matches {glob!r} in {folder}")
    numbered = raw.select(
        F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"),
        F.monotonically_increasing_id().alias("_row_id"),
        F.col("value").alias("line"),
    )
    first = numbered.groupBy("file_name").agg(F.min("_row_id").alias("_first_id"))
    lines = (numbered.join(first, "file_name")
             .select("file_name", (F.col("_row_id") - F.col("_first_id")).alias("line_no"), "line"))
    return scan_trace_lines(lines, glob="*", header=header, check=False)


def scan_trace_archives(files: DataFrame, glob: str = "*.csv.gz", header: bool = True) -> DataFrame:
    """Lines of gzip files held as rows ``(file_name, content)``.

    A file may consist of several gzip members; lines may end at ``\\n``,
    ``\\r\\n`` or ``\\r``, also across members.  With ``header`` the first
    line of each file is left out.  Raises when no file matches ``glob``.
    """
    matched = files.where(F.col("file_name").rlike(glob_regex(glob))).select("file_name", "content")
    _require_rows(matched.select("file_name"), repr(glob))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                packed = gzip.open(pa.BufferReader(content.as_buffer()))
                # Without a newline argument all three line ends are read as one.
                lines = enumerate(line.removesuffix("\n") for line in io.TextIOWrapper(packed, encoding="utf-8"))
                lines = islice(lines, int(header), None)
                while part := list(islice(lines, LINES_HELD)):
                    numbers, texts = zip(*part)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(part), pa.string()), pa.array(numbers, pa.int64()),
                         pa.array(texts, pa.string())], ["file_name", "line_no", "line"])

    return matched.mapInArrow(read, "file_name string, line_no bigint, line string")
