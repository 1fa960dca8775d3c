"""JSON wire codec of the telemetry messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.functions.timecols import as_column
from fleetscope.schemas import WIRE_SCHEMA

#: from_json options: keep what parses, NULL the rest.  NaN tokens count as
#: numbers, as the agents may send them.
_DECODE_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}


def _strict(field: str, parsed: Column, text: Column) -> Column:
    """The parsed field, NULL where Spark converted another JSON type.

    Spark reads quoted "NaN" and "Infinity" as numbers and turns true, objects
    and arrays into text.  Only values that look like the result of that are
    compared with the message.
    """
    value = parsed[field]
    if field == "event_time":
        return value
    if field == "vm_id":
        doubtful = value.rlike(r"^(true$|false$|\{|\[)")
        converted = text.rlike(rf'"{field}"\s*:\s*(true|false|\{{|\[)')
    else:
        # Read as text, a NaN token comes back in quotes and a quoted "NaN" without.
        doubtful = F.isnan(value) | (F.abs(value) == float("inf"))
        converted = ~F.from_json(text, f"{field} string", _DECODE_OPTIONS)[field].startswith('"')
    return F.when(~F.coalesce(doubtful & converted, F.lit(False)), value)


def decode_value(value: str | Column) -> Column:
    """Parse a message value (bytes or text) against the five-field schema.

    A field that is missing, JSON null or of another JSON type comes back
    NULL (quoted numbers, fractional event times, text measures); integer
    measures and NaN are numbers; a numeric vm_id becomes its text.  A value
    that is not exactly one JSON object gives NULL.
    """
    def one_object(text: Column, rows: Column) -> Column:
        parsed = F.get(rows, F.lit(0))
        fields = F.struct(*[_strict(f, parsed, text).alias(f) for f in WIRE_SCHEMA.fieldNames()])
        return F.when((F.size(rows) == 2) & parsed.isNotNull() & text.rlike(r"\}\s*$"), fields)

    # As the first of an array's two elements, so that text after the object or
    # another object shows.  The lambda keeps the parse from being repeated.
    text = as_column(value).cast("string")
    rows = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), T.ArrayType(WIRE_SCHEMA), _DECODE_OPTIONS)
    return F.transform(F.array(rows), lambda found: one_object(text, found))[0]


def is_json_object(value: str | Column) -> Column:
    """True when the value is exactly one JSON object."""
    return decode_value(value).isNotNull()


def encode_reading(event_time: str | Column, vm_id: str | Column,
                   min_cpu: str | Column, max_cpu: str | Column,
                   avg_cpu: str | Column, digits: int = 4) -> Column:
    """One JSON object per reading, fields in wire order.

    ``event_time`` is a TIMESTAMP written as whole epoch seconds (fraction
    dropped); measures are rounded half away from zero to ``digits`` places;
    NULL becomes JSON null, and NaN and infinity the tokens the agents send.
    """
    ts = as_column(event_time)
    seconds = F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("long")
    payload = F.struct(
        seconds.alias("event_time"),
        as_column(vm_id).alias("vm_id"),
        F.round(as_column(min_cpu), digits).alias("min_cpu"),
        F.round(as_column(max_cpu), digits).alias("max_cpu"),
        F.round(as_column(avg_cpu), digits).alias("avg_cpu"),
    )
    # Spark writes these numbers in quotes.  Quotes inside an id are escaped, so no id matches.
    return F.regexp_replace(F.to_json(payload, {"ignoreNullFields": "false"}),
                            r'(_cpu":)"(NaN|-?Infinity)"', "$1$2")
