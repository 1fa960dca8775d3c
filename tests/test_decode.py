"""Decoding of broker message values, including malformed ones."""

from __future__ import annotations

import datetime as dt

from fleetscope.functions.codec import decode_value
from fleetscope.operators import decode
from fleetscope.schemas import MESSAGE_SCHEMA
from fleetscope.sources.messages import topic_records

ARRIVAL = dt.datetime(2026, 5, 4, 6, 0, tzinfo=dt.timezone.utc)

# Payloads made up for the test, covering the malformed cases agents send.
PAYLOADS = [
    b'{"event_time": 1777874400, "vm_id": "a", "min_cpu": 1.5, "max_cpu": 2.5, "avg_cpu": 2.0}',
    b'{"vm_id": "b", "avg_cpu": 3, "event_time": 1777874401, "seq": 7, "min_cpu": 1, "max_cpu": 4}',
    b'{"event_time": "1777874402", "vm_id": "c", "avg_cpu": "x"}',
    b'{"event_time": 1777874403.5, "vm_id": 7, "avg_cpu": NaN}',
    b'{"event_time": 1777874404, "vm_id": null, "avg_cpu": 1.0}',
    b'{"event_time": 1777874405, "vm_id": "e"',
    b"ping",
    b"",
    b'{"event_time": 1777874406, "vm_id": "' + b"x" * 300 + b'", "avg_cpu": 1.0}',
    b'{"event_time": 1777874407, "vm_id": "f ", "min_cpu": -1.0, "max_cpu": 250.0}',
    b'{"event_time": 99999999999999, "vm_id": "g", "avg_cpu": 1.0}',
]


def _messages(spark):
    rows = [(0, i, ARRIVAL, bytearray(p)) for i, p in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_decode_keeps_every_message(spark):
    rows = {r.offset: r for r in decode.decode_events(_messages(spark)).collect()}
    assert len(rows) == len(PAYLOADS)
    assert rows[0].event_time == 1777874400 and rows[0].avg_cpu == 2.0
    assert rows[1].vm_id == "b" and rows[1].avg_cpu == 3.0 and rows[1].max_cpu == 4.0
    assert rows[2].event_time is None and rows[2].vm_id == "c" and rows[2].avg_cpu is None
    assert rows[3].event_time is None and rows[3].vm_id == "7" and rows[3].avg_cpu != rows[3].avg_cpu
    assert rows[5].vm_id is None and rows[6].vm_id is None and rows[7].vm_id is None


def test_readings_drop_only_unkeyed(spark):
    rows = {r.offset: r for r in decode.readings_from_messages(_messages(spark)).collect()}
    assert sorted(rows) == [0, 1, 2, 3, 8, 9, 10]
    assert rows[0].event_time == dt.datetime(2026, 5, 4, 6, 0)
    assert rows[9].vm_id == "f " and rows[9].min_cpu == -1.0
    assert rows[10].event_time is None  # beyond the timestamp range


def test_quality_reasons(spark):
    got = {r.reason: r.messages for r in decode.message_quality(_messages(spark)).collect()}
    assert got == {"ok": 2, "no_avg_cpu": 1, "no_event_time": 3, "no_vm_id": 1,
                   "not_json": 3, "vm_id_too_long": 1}
    assert sum(got.values()) == len(PAYLOADS)


def test_repeated_payloads(spark):
    rows = [(0, i, ARRIVAL + dt.timedelta(seconds=i), bytearray(p))
            for i, p in enumerate([b"x", b"y", b"x", b"x", b" x"])]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    got = [(r.value, r.copies, r.first_arrival.second, r.last_arrival.second)
           for r in decode.repeated_payloads(df).collect()]
    assert got == [("x", 3, 0, 3)]


def test_encode_then_decode_round_trips(spark):
    from fleetscope.functions.codec import encode_reading

    t = dt.datetime(2026, 5, 4, 6, 0, 1, 500000)
    df = spark.createDataFrame(
        [(t, "é id ", 0.03125, None, 12.0), (t, "", float("nan"), 1.00005, -2.0)],
        "event_time timestamp, vm_id string, min_cpu double, max_cpu double, avg_cpu double")
    encoded = df.select(encode_reading("event_time", "vm_id", "min_cpu", "max_cpu", "avg_cpu").alias("value"))
    back = decode.readings_from_messages(encoded, keep=()).collect()
    assert back[0].event_time == dt.datetime(2026, 5, 4, 6, 0, 1)
    assert back[0].vm_id == "é id " and back[0].min_cpu == 0.0313 and back[0].max_cpu is None
    assert back[1].vm_id == "" and back[1].max_cpu == 1.0001 and back[1].avg_cpu == -2.0
    text = encoded.first().value
    assert text.index('"event_time"') < text.index('"vm_id"') < text.index('"min_cpu"')


def test_missing_value_is_a_row_of_nulls(spark):
    rows = [(0, 0, ARRIVAL, None), (0, 1, ARRIVAL, None), (0, 2, ARRIVAL, bytearray(PAYLOADS[0]))]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    decoded = {r.offset: r for r in decode.decode_events(df).collect()}
    assert len(decoded) == 3 and decoded[0].vm_id is None and decoded[2].vm_id == "a"
    assert {r.reason: r.messages for r in decode.message_quality(df).collect()} == {"not_json": 2, "ok": 1}
    assert decode.repeated_payloads(df).count() == 0


def test_values_of_other_json_types_are_null(spark):
    """Made-up payloads that a lenient parser would accept."""
    reading = '{"event_time": 5, "vm_id": "a", "min_cpu": %s, "avg_cpu": 2.5}'
    cases = {
        reading % "NaN": ("a", "nan", None), reading % '"NaN"': ("a", None, None),
        reading % '"Infinity"': ("a", None, None),
        '{"vm_id": true}': (None, None, "no_vm_id"), '{"vm_id": {"a": 1}}': (None, None, "no_vm_id"),
        '{"vm_id": [1]}': (None, None, "no_vm_id"), '{"vm_id": "true"}': ("true", None, "no_event_time"),
        '{"vm_id": "{x"}': ("{x", None, "no_event_time"), '{"vm_id": 12}': ("12", None, "no_event_time"),
        "{'vm_id': 'a'}": (None, None, "not_json"), reading % "1" + " x": (None, None, "not_json"),
        reading % "1" * 2: (None, None, "not_json"), ",".join([reading % "1"] * 2): (None, None, "not_json"),
        "[" + reading % "1" + "]": (None, None, "not_json"), "null": (None, None, "not_json"),
        " " + reading % "1" + "\n": ("a", "1.0", None),
    }
    rows = [(0, i, ARRIVAL, bytearray(text.encode())) for i, text in enumerate(cases)]
    got = decode.classify_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA), ("offset",)).collect()
    seen = {r.offset: (r.vm_id, None if r.min_cpu is None else str(r.min_cpu), r.reason) for r in got}
    assert [seen[i] for i in range(len(cases))] == list(cases.values())


def test_topic_records_have_the_landed_columns(spark):
    record = [(b"k", b"v", "t", 1, 7, ARRIVAL, 0)]
    kafka = spark.createDataFrame(record, "key binary, value binary, topic string, partition int, offset bigint, "
                                          "timestamp timestamp, timestampType int")
    assert topic_records(kafka).schema.fieldNames() == MESSAGE_SCHEMA.fieldNames()


def test_only_one_whole_object_decodes(spark):
    good = '{"event_time": 1704067200, "vm_id": "a", "min_cpu": 1, "max_cpu": NaN, "avg_cpu": 2.5}'
    nested = '{"event_time": 1704067200, "vm_id": "a", "avg_cpu": NaN, "debug": {"avg_cpu": "NaN"}}'
    quoted = '{"event_time": 1704067200, "vm_id": "a", "avg_cpu": "NaN", "debug": {"avg_cpu": NaN}}'
    values = [good, f" {good}\n", f"{good}] junk", f"{good}] }}", f"{good},{good}", f"{good}{good}", nested, quoted]
    parsed = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string").select(
        "i", decode_value("value").alias("r")).orderBy("i").collect()
    assert [row.r is not None for row in parsed] == [True, True, False, False, False, False, True, True]
    assert str(parsed[6].r.avg_cpu) == "nan" and parsed[7].r.avg_cpu is None
