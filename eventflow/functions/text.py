"""Column expressions for splitting and validating raw text fields.

Every function here returns a :class:`pyspark.sql.Column` built from
built-in Spark functions, so parsing stays inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what a classic string trim removes at both ends
# (space, tab, CR, LF and the other control characters).
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# Java regular expressions: ``\z`` is the very end of the text (``$`` would
# also match before a final line break).
_INTEGER = r"^[+-]?[0-9]+\z"
_AMOUNT = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
_PRICE = r"^[+-]?[0-9]+(\.[0-9]{1,2})?\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(text: Column | str, separator: str) -> Column:
    """Split on a literal separator, dropping trailing empty fields.

    Leading and inner empty fields are kept. An empty text gives one empty
    field and a text made only of separators gives none.
    """
    if len(separator) != 1:
        raise ValueError("the separator must be one character")
    text = col_of(text)
    sep = re.escape(separator)
    stripped = F.rtrim(text, F.lit(separator))
    return (
        F.when(text.isNull(), F.lit(None))
        .when((F.length(text) > 0) & (F.length(stripped) == 0), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, sep, -1))
    )


def field(fields: Column, index: int) -> Column:
    """The 0-based field of a split array, null when absent (never raises)."""
    return F.get(fields, index)


def folder_of(path: Column | str) -> Column:
    """What stands before the last '/' of a path; empty without one."""
    return F.regexp_replace(col_of(path), r"/?[^/]*\z", "")


def trim_control(text: Column | str) -> Column:
    """Remove characters U+0000 to U+0020 from both ends."""
    return F.btrim(col_of(text), F.lit(CONTROL_AND_SPACE))


def strict_long(text: Column | str) -> Column:
    """Base-10 integer with optional sign that fits 64 bits, else null."""
    text = col_of(text)
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def strict_amount(text: Column | str) -> Column:
    """Optional '-', digits, optionally '.' and one or two digits, as decimal(18,2)."""
    text = col_of(text)
    return F.when(text.rlike(_AMOUNT), text.try_cast("decimal(18,2)"))


def strict_price(text: Column | str) -> Column:
    """A price with at most two fraction digits, surrounding blanks allowed."""
    text = trim_control(text)
    return F.when(text.rlike(_PRICE), text.try_cast("decimal(18,2)"))


def epoch_seconds_to_ts(seconds: Column) -> Column:
    """Epoch seconds to a timestamp; null when outside the timestamp range."""
    micros = F.try_multiply(seconds, F.lit(1_000_000))
    return F.when(micros.isNotNull(), F.timestamp_micros(micros))


def written_date(text: Column | str, pattern: str, order: tuple[int, int, int]) -> Column:
    """Calendar date written in the text (three regex groups: year, month, day).

    Only call it where the whole date-time is known to be valid.
    """
    text = col_of(text)
    y, mo, d = (F.regexp_extract(text, pattern, g).try_cast("int") for g in order)
    return F.make_date(y, mo, d)


def parse_datetime(text: Column | str, pattern: str, order: tuple[int, ...], zone: str) -> Column:
    """A strict date-time read through a regular expression with six groups.

    ``order`` gives the group numbers of year, month, day, hour, minute and
    second. Impossible values (31 February, 25:61) give null, and the wall
    time is read in the fixed ``zone`` whatever the session time zone is.
    """
    text = col_of(text)
    y, mo, d, h, mi, s = (F.regexp_extract(text, pattern, g).try_cast("int") for g in order)
    # A second of 60 would roll over into the next minute; it is not a real time.
    return F.when(
        text.rlike(pattern) & (s < 60),
        F.try_make_timestamp(y, mo, d, h, mi, s.cast("decimal(16,6)"), F.lit(zone)),
    )
