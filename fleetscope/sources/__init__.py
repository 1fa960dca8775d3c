"""Readers: landed tables, broker message streams and CSV traces."""

from fleetscope.sources.messages import read_messages, read_message_stream
from fleetscope.sources.tables import read_input, read_time_range, table_path
from fleetscope.sources.trace import read_trace_files, scan_trace_lines

__all__ = [
    "read_input",
    "read_message_stream",
    "read_messages",
    "read_time_range",
    "read_trace_files",
    "scan_trace_lines",
    "table_path",
]
