"""Column expressions shared by the operators."""

from fleetscope.functions.bands import threshold_band
from fleetscope.functions.codec import decode_value, encode_reading, is_json_object
from fleetscope.functions.timecols import (
    as_column,
    bucket_start,
    duration_seconds,
    epoch_to_timestamp,
    seconds_between,
    to_utc_datetime,
    utc_day,
    utc_hour,
)

__all__ = [
    "as_column",
    "bucket_start",
    "decode_value",
    "duration_seconds",
    "encode_reading",
    "epoch_to_timestamp",
    "is_json_object",
    "seconds_between",
    "threshold_band",
    "to_utc_datetime",
    "utc_day",
    "utc_hour",
]
