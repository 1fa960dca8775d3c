"""Appending result rows to a relational database over JDBC."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame


def jdbc_append(df: DataFrame, url: str, table: str,
                properties: Mapping[str, str] | None = None) -> None:
    """Append ``df`` to ``table``; a failed write raises.

    A retried write may add rows twice, as JDBC appends are not atomic across
    tasks.
    """
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode("append")
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def jdbc_batch_sink(url: str, table: str,
                    properties: Mapping[str, str] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each non-empty micro-batch.

    Empty batches write nothing; a failed write raises, which stops the
    query instead of losing the batch, and the restarted query replays it.
    A replay appends the batch again: give the table a key that rejects or
    merges repeated rows.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                jdbc_append(batch, url, table, properties)
        finally:
            batch.unpersist()

    return sink
