"""The trace parser against plain Python parsing of every line."""

from __future__ import annotations

import math

import pytest

from fleetscope.operators import trace as ops
from fleetscope.sources.tables import read_input
from fleetscope.sources.trace import scan_trace_lines


def _python_parse(line: str):
    parts = line.strip().split(",")
    if len(parts) < 5:
        return "too_short", None
    try:
        row = (int(parts[0]), parts[1], float(parts[2]), float(parts[3]), float(parts[4]))
    except ValueError:
        return "not_numeric", None
    return None, row


def _same(a, b):
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parser_matches_python(spark, data_root, folder):
    lines = scan_trace_lines(read_input(spark, str(data_root / folder), "cpu_trace_lines"))
    parsed = {(r.file_name, r.line_no): r for r in ops.parse_trace(lines).collect()}
    rejects = {(r.file_name, r.line_no): r.reason for r in ops.trace_rejects(lines).collect()}
    for r in lines.collect():
        key = (r.file_name, r.line_no)
        reason, row = _python_parse(r.line)
        if reason:
            assert rejects.get(key) == reason, (key, r.line)
            assert key not in parsed
        else:
            got = parsed[key]
            values = (got.timestamp, got.vm_id, got.min_cpu, got.max_cpu, got.avg_cpu)
            assert all(_same(a, b) for a, b in zip(values, row)), (key, r.line, values)
            assert key not in rejects
