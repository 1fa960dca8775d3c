"""Joins against derived lookup tables whose size is checked first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.config import reliable_checkpoint

#: Largest lookup table shipped to every task as a broadcast, in rows and in bytes.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 128 * 2 ** 20
#: Bytes that a row and each of its columns take in a broadcast besides their values.
ROW_BYTES, COLUMN_BYTES = 48, 8


def measured_size(table: DataFrame) -> tuple[int, int]:
    """Rows of ``table``, and about the bytes they take in memory."""
    values = sum((F.coalesce(F.octet_length(F.col(f"`{name}`").cast("string")), F.lit(0)) for name in table.columns),
                 F.lit(ROW_BYTES + COLUMN_BYTES * len(table.columns)).cast("bigint"))
    rows, size = table.agg(F.count("*"), F.coalesce(F.sum(values), F.lit(0))).first()
    return rows, size


def join_bounded(large: DataFrame, small: DataFrame, on, how: str = "inner",
                 max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Join ``large`` with a derived lookup table, broadcasting it only when
    it was measured to have at most ``max_rows`` and ``max_bytes``; otherwise a
    shuffle join.

    The lookup is materialised once with a reliable checkpoint, so the
    measurement and the join read the same rows and its lineage is cut.
    """
    small = reliable_checkpoint(small)
    rows, size = measured_size(small)
    if rows <= max_rows and size <= max_bytes:
        small = F.broadcast(small)
    return large.join(small, on, how)
