"""Column expressions shared by the operators."""

from clickledger.functions.calendar import (
    LOCAL_OFFSET_MS,
    epoch_seconds_local_day,
    local_day,
    local_label,
    timestamp_local_day,
    utc_text_local_day,
    utc_text_to_timestamp,
)
from clickledger.functions.jsontext import is_json_object, is_single_json

__all__ = [
    "LOCAL_OFFSET_MS",
    "epoch_seconds_local_day",
    "is_json_object",
    "is_single_json",
    "local_day",
    "local_label",
    "timestamp_local_day",
    "utc_text_local_day",
    "utc_text_to_timestamp",
]
