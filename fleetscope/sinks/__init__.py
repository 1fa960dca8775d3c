"""Writers: day-partitioned tables, split outputs, messages, JDBC."""

from fleetscope.sinks.events import publish_events, read_published
from fleetscope.sinks.jdbc import jdbc_append
from fleetscope.sinks.tables import write_checked, write_partitioned

__all__ = ["jdbc_append", "publish_events", "read_published", "write_checked", "write_partitioned"]
