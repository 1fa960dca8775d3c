"""Schemas of the wire format and the stored tables, with their rules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

#: The five-field JSON message the VM agents send.
WIRE_SCHEMA = T.StructType([
    T.StructField("event_time", T.LongType()),
    T.StructField("vm_id", T.StringType()),
    T.StructField("min_cpu", T.DoubleType()),
    T.StructField("max_cpu", T.DoubleType()),
    T.StructField("avg_cpu", T.DoubleType()),
])

#: Broker records as a topic (or its landed copy) delivers them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

MEASURES = ("min_cpu", "max_cpu", "avg_cpu")

#: Longest VM id the result tables accept (VARCHAR(255)).
MAX_ID_LENGTH = 255


@dataclass(frozen=True)
class TableSpec:
    """Constraints of a result table: NOT NULL columns, id columns, key."""

    name: str
    not_null: tuple[str, ...]
    id_columns: tuple[str, ...]
    key: tuple[str, ...]


AGGREGATES = TableSpec(
    name="vm_cpu_aggregates",
    not_null=("window_start", "window_end", "vm_id", "avg_cpu", "record_count"),
    id_columns=("vm_id",),
    key=("window_start", "vm_id"),
)

PAIRS = TableSpec(
    name="vm_cpu_correlations",
    not_null=("window_start", "vm_id_a", "vm_id_b"),
    id_columns=("vm_id_a", "vm_id_b"),
    key=("window_start", "vm_id_a", "vm_id_b"),
)

HELD = TableSpec(
    name="vm_metrics_held",
    not_null=("window_start", "window_end", "vm_id", "cpu_held", "last_event_time"),
    id_columns=("vm_id",),
    key=("window_start", "vm_id"),
)

RAW = TableSpec(
    name="vm_raw_telemetry",
    not_null=("event_time", "vm_id", "avg_cpu"),
    id_columns=("vm_id",),
    key=(),
)

#: Columns of the stored result tables.
AGGREGATES_DDL = ("window_start timestamp, window_end timestamp, vm_id string, avg_cpu double, "
                  "max_cpu double, min_cpu double, record_count bigint")
HELD_DDL = ("window_start timestamp, window_end timestamp, vm_id string, cpu_held double, "
            "last_event_time timestamp")
PAIRS_DDL = "window_start timestamp, vm_id_a string, vm_id_b string, cpu_a double, cpu_b double"
READINGS_DDL = "event_time timestamp, vm_id string, min_cpu double, max_cpu double, avg_cpu double"
ARCHIVE_DDL = "day date, partition int, offset bigint, broker_time timestamp, value binary"
