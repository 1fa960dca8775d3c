"""From broker records to typed CPU readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.codec import decode_value
from fleetscope.functions.timecols import epoch_to_timestamp
from fleetscope.schemas import MAX_ID_LENGTH

WIRE_FIELDS = ("event_time", "vm_id", "min_cpu", "max_cpu", "avg_cpu")

#: Reasons a message cannot become a stored reading, in the order checked.
REJECT_REASONS = ("not_json", "no_vm_id", "vm_id_too_long", "no_event_time", "no_avg_cpu")


def decode_events(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Every message with its five wire fields; nothing dropped.

    ``event_time`` stays integer epoch seconds.  Unparseable or unkeyed
    messages are rows of NULL fields.  The parsed struct is unpacked by a
    one-row ``inline`` generator, so the JSON is parsed once per message
    even when a filter on a decoded field follows (the optimizer keeps
    such filters above the generator instead of re-parsing inside them).
    """
    return _parsed(messages, keep).drop("_is_object")


def _parsed(messages: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """``keep``, ``_is_object`` and the wire fields, from one parse per message."""
    fields = F.transform(F.array(decode_value("value")), lambda event: F.struct(
        event.isNotNull().alias("_is_object"), *[event[f].alias(f) for f in WIRE_FIELDS]))
    return messages.select(*keep, F.inline(fields))


def readings_from_messages(messages: DataFrame,
                           keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Typed readings of the messages that carry a VM id.

    ``event_time`` becomes a UTC TIMESTAMP (NULL when absent or out of the
    timestamp range); ``vm_id`` is kept exactly, empty ids included;
    measures are as decoded, without a range check.  The NULL-id filter is
    the only one, so repeated messages stay separate rows.
    """
    events = decode_events(messages, keep)
    return (events.where(F.col("vm_id").isNotNull())
            .select(*keep, epoch_to_timestamp("event_time").alias("event_time"),
                    "vm_id", "min_cpu", "max_cpu", "avg_cpu"))


def reject_reason(is_object: Column, event_time: Column, vm_id: Column, avg_cpu: Column) -> Column:
    """First reason a decoded message cannot be stored, or NULL when it can.

    ``is_object`` tells whether the value is one JSON object; ``event_time``
    is the decoded timestamp (NULL when missing or out of
    range).  NaN, negative and above-100 measures are fine, as are empty
    and space-padded ids.
    """
    return (F.when(~is_object, F.lit("not_json"))
            .when(vm_id.isNull(), F.lit("no_vm_id"))
            .when(F.length(vm_id) > MAX_ID_LENGTH, F.lit("vm_id_too_long"))
            .when(event_time.isNull(), F.lit("no_event_time"))
            .when(avg_cpu.isNull(), F.lit("no_avg_cpu")))


def classify_messages(messages: DataFrame,
                      keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Decoded messages with ``reason`` (NULL for a storable reading)."""
    events = _parsed(messages, keep)
    ts = epoch_to_timestamp("event_time")
    return events.select(
        *keep,
        ts.alias("event_time"),
        "vm_id", "min_cpu", "max_cpu", "avg_cpu",
        reject_reason(F.col("_is_object"), ts, F.col("vm_id"), F.col("avg_cpu")).alias("reason"),
    )


def message_quality(messages: DataFrame) -> DataFrame:
    """Messages per first reason they are unusable (``ok`` when usable).

    One row per reason present; the counts add up to the message count.
    """
    classified = classify_messages(messages, keep=())
    return (classified.groupBy(F.coalesce("reason", F.lit("ok")).alias("reason"))
            .agg(F.count(F.lit(1)).alias("messages")))


def repeated_payloads(messages: DataFrame) -> DataFrame:
    """Payloads delivered more than once, compared as exact bytes (a
    missing value is no payload).

    Grouping on the raw bytes is a partial (map-side) aggregation, so even
    a payload carried by a large share of all messages costs one row per
    task before the shuffle.
    """
    return (messages.where(F.col("value").isNotNull()).groupBy("value")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("broker_time").alias("first_arrival"),
                 F.max("broker_time").alias("last_arrival"))
            .where(F.col("copies") >= 2)
            .select(F.col("value").cast("string").alias("value"), "copies",
                    "first_arrival", "last_arrival"))
