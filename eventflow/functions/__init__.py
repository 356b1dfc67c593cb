"""Column-level building blocks shared by the operators."""

from eventflow.functions.hashing import visitor_slot, visitor_slot_py
from eventflow.functions.text import (
    CONTROL_AND_SPACE,
    epoch_seconds_to_ts,
    field,
    folder_of,
    parse_datetime,
    split_fields,
    strict_amount,
    strict_long,
    strict_price,
    trim_control,
    written_date,
)
from eventflow.functions.time import floor_to, micros, tumbling_end, utc_date, utc_text

__all__ = [
    "CONTROL_AND_SPACE",
    "epoch_seconds_to_ts",
    "field",
    "floor_to",
    "folder_of",
    "micros",
    "parse_datetime",
    "split_fields",
    "strict_amount",
    "strict_long",
    "strict_price",
    "trim_control",
    "tumbling_end",
    "utc_date",
    "utc_text",
    "visitor_slot",
    "visitor_slot_py",
    "written_date",
]
