"""The visitor slot hash of the bitmap visitor count.

The slot of a user id is computed over the characters ``c`` of its decimal
text as ``h = (h * 78 + code(c)) mod 2**28``, starting from ``h = 0``. So
the slot space has 2**28 positions and different users can share a slot,
which makes slot counts a lower bound of exact visitor counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_BITS = 28
SLOT_MULTIPLIER = 78
_MAX_DIGITS = 20  # "-9223372036854775808" is the longest 64-bit decimal text


def _slot_of_text(uid: Column, bits: int) -> Column:
    """Slot computed over the characters of the id text (any sign).

    A fold over the characters keeps the generated code small; an unrolled
    form would make the whole projection too large for the JIT compiler.
    """
    cap = F.lit(1 << bits)
    chars = F.split(uid.cast("string"), "")
    return F.aggregate(chars, F.lit(0).cast("bigint"), lambda h, c: (h * SLOT_MULTIPLIER + F.ascii(c)) % cap)


def _slot_of_digits(uid: Column, bits: int) -> Column:
    """Slot of a non-negative id from its decimal digits, without building text.

    With ``P[k] = 78**k mod 2**bits``, the slot is the sum over the digits
    ``d_k`` (k counted from the last digit) of ``(code('0') + d_k) * P[k]``,
    reduced mod ``2**bits``. Every term is a long, and digits come from
    exact integer remainders.
    """
    modulus = 1 << bits
    total = F.lit(0).cast("bigint")
    for k in range(_MAX_DIGITS - 1):
        scale = 10 ** k
        if k < _MAX_DIGITS - 2:
            digit = ((F.pmod(uid, F.lit(scale * 10)) - F.pmod(uid, F.lit(scale))) / F.lit(scale)).cast("bigint")
        else:
            digit = ((uid - F.pmod(uid, F.lit(scale))) / F.lit(scale)).cast("bigint")
        term = (F.lit(ord("0")) + digit) * F.lit(pow(SLOT_MULTIPLIER, k, modulus))
        total = total + (term if k == 0 else F.when(uid >= F.lit(scale), term).otherwise(F.lit(0)))
    return total % F.lit(modulus)


def visitor_slot(user_id: Column | str, bits: int = SLOT_BITS) -> Column:
    """Slot of a 64-bit user id, as plain arithmetic inside generated code.

    Non-negative ids (the usual case) use the digit form; negative ids fall
    back to the character form, which also covers the leading '-'.
    """
    uid = F.col(user_id) if isinstance(user_id, str) else user_id
    return F.when(uid >= 0, _slot_of_digits(uid, bits)).when(uid < 0, _slot_of_text(uid, bits))


def visitor_slot_py(user_id: int, bits: int = SLOT_BITS) -> int:
    """Plain Python form of :func:`visitor_slot`, for checks."""
    h = 0
    for ch in str(user_id):
        h = (h * SLOT_MULTIPLIER + ord(ch)) % (1 << bits)
    return h
