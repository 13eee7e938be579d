"""Numeric codes for incident text: the shift-xor time hash and the signed byte sum.

Both codes are defined over UTF-16 code units, the way JVM strings store text.
Spark's ``split(s, '')`` yields code points, so a character outside the Basic
Multilingual Plane is expanded here into its surrogate pair. Everything is a
built-in expression, so the work stays in the JVM next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Modulus applied to the time hash: the largest 32-bit signed integer.
TIME_HASH_MODULUS = 2147483647

# Text holding a character outside the Basic Multilingual Plane (two UTF-16 units).
_BEYOND_BMP = "[\\x{10000}-\\x{10FFFF}]"


def _as_col(text: Column | str) -> Column:
    return F.col(text) if isinstance(text, str) else text


def code_points(text: Column | str) -> Column:
    """Array of the code points of ``text``, in order."""
    chars = F.filter(F.split(_as_col(text), ""), lambda ch: ch != "")
    return F.transform(chars, lambda ch: F.ascii(ch))


def _high_surrogate(u: Column) -> Column:
    return F.shiftright(u - 65536, 10) + 55296


def _low_surrogate(u: Column) -> Column:
    return ((u - 65536).bitwiseAND(F.lit(1023))) + 56320


def _hash_step(h: Column, unit: Column) -> Column:
    return F.shiftleft(h, 5).bitwiseXOR(F.shiftright(h, 27)).bitwiseXOR(unit)


def shift_xor_hash(text: Column | str, modulus: int = TIME_HASH_MODULUS) -> Column:
    """Signed 32-bit shift-xor hash of ``text``, then the sign-keeping remainder, as a double.

    ``h = ((h << 5) ^ (h >> 27)) ^ unit`` over the UTF-16 code units, starting at 0,
    with shifts that wrap at 32 bits and an arithmetic right shift. The code depends
    on the exact text: ``'00:00:00'`` and ``'0:00:00'`` differ, and different clock
    times can share a code.
    """

    col = _as_col(text)

    def step(h: Column, u: Column) -> Column:
        pair = _hash_step(_hash_step(h, _high_surrogate(u)), _low_surrogate(u))
        return F.when(u < 65536, _hash_step(h, u)).otherwise(pair)

    # Most text is within the BMP, where a character is one unit: one fold, no branch.
    bmp = F.aggregate(F.split(col, ""), F.lit(0), lambda h, ch: _hash_step(h, F.ascii(ch)))
    full = F.aggregate(code_points(col), F.lit(0), step)
    h = F.when(col.rlike(_BEYOND_BMP), full).otherwise(bmp)
    return (h % F.lit(int(modulus))).cast("double")


def _signed_byte(u: Column) -> Column:
    return (u + 128).bitwiseAND(F.lit(255)) - 128


def signed_byte_sum(text: Column | str) -> Column:
    """Sum over the UTF-16 code units of ``text`` of each unit's low 8 bits read as a
    signed byte (-128..127), as a double. Anagrams share a code: ``'AB'`` and ``'BA'``."""

    col = _as_col(text)

    def add(total: Column, u: Column) -> Column:
        pair = _signed_byte(_high_surrogate(u)) + _signed_byte(_low_surrogate(u))
        return total + F.when(u < 65536, _signed_byte(u)).otherwise(pair)

    zero = F.lit(0).cast("bigint")
    bmp = F.aggregate(F.split(col, ""), zero, lambda t, ch: t + _signed_byte(F.ascii(ch)))
    full = F.aggregate(code_points(col), zero, add)
    return F.when(col.rlike(_BEYOND_BMP), full).otherwise(bmp).cast("double")
