"""Time arithmetic on epoch microseconds.

Window edges are computed with exact integer arithmetic on
``unix_micros`` so they do not depend on the session time zone and stay
inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def micros(ts: Column | str) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def floor_to(ts: Column | str, seconds: int, offset_seconds: int = 0) -> Column:
    """Start of the aligned interval of ``seconds`` holding ``ts``, as epoch micros."""
    size = seconds * MICROS
    m = micros(ts)
    return m - F.pmod(m - F.lit(offset_seconds * MICROS), F.lit(size))


def tumbling_end(ts: Column | str, seconds: int, offset_seconds: int = 0) -> Column:
    """End of the tumbling window ``[start, end)`` of ``seconds`` holding ``ts``."""
    return F.timestamp_micros(floor_to(ts, seconds, offset_seconds) + F.lit(seconds * MICROS))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(micros(ts) / F.lit(86_400 * MICROS)).cast("int"))


def utc_text(ts: Column | str, pattern: str) -> Column:
    """Format an instant as UTC wall time text."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), pattern)
