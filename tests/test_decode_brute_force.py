"""The decoder against a plain-Python decoding of every message."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

from fleetscope.operators import decode
from fleetscope.sources.messages import read_messages

MIN_EPOCH, MAX_EPOCH = -62135596800, 253402300799


def _python_decode(value: bytes | None):
    """Fields per the wire rules: wrong JSON types and non-objects give NULL."""
    fields = dict.fromkeys(("event_time", "vm_id", "min_cpu", "max_cpu", "avg_cpu"))
    if value is None:
        return fields, False
    try:
        doc = json.loads(bytes(value).decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return fields, False
    if not isinstance(doc, dict):
        return fields, False
    t = doc.get("event_time")
    fields["event_time"] = t if isinstance(t, int) and not isinstance(t, bool) else None
    vm = doc.get("vm_id")
    if isinstance(vm, str):
        fields["vm_id"] = vm
    elif isinstance(vm, int) and not isinstance(vm, bool):
        fields["vm_id"] = str(vm)
    for name in ("min_cpu", "max_cpu", "avg_cpu"):
        v = doc.get(name)
        fields[name] = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    return fields, True


def _same_number(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decoder_matches_python_json(spark, data_root, folder):
    messages = read_messages(spark, str(data_root / folder))
    raw = {(r.partition, r.offset): r.value for r in messages.select("partition", "offset", "value").collect()}
    decoded = {(r.partition, r.offset): r for r in decode.decode_events(messages).collect()}
    assert decoded.keys() == raw.keys()
    expected_reasons = {}
    for key, value in raw.items():
        fields, is_object = _python_decode(value)
        row = decoded[key]
        for name, want in fields.items():
            assert _same_number(getattr(row, name), want), (key, name, getattr(row, name), want, value[:200])
        t = fields["event_time"]
        has_time = t is not None and MIN_EPOCH <= t <= MAX_EPOCH
        reason = ("not_json" if not is_object else "no_vm_id" if fields["vm_id"] is None
                  else "vm_id_too_long" if len(fields["vm_id"]) > 255
                  else "no_event_time" if not has_time
                  else "no_avg_cpu" if fields["avg_cpu"] is None else "ok")
        expected_reasons[reason] = expected_reasons.get(reason, 0) + 1
    got = {r.reason: r.messages for r in decode.message_quality(messages).collect()}
    assert got == expected_reasons
    readings = decode.readings_from_messages(messages).collect()
    assert len(readings) == sum(1 for v in raw.values() if _python_decode(v)[0]["vm_id"] is not None)
    for r in readings:
        t = decoded[(r.partition, r.offset)].event_time
        want = None if t is None or not MIN_EPOCH <= t <= MAX_EPOCH else \
            dt.datetime(1970, 1, 1) + dt.timedelta(seconds=t)
        assert r.event_time == want
