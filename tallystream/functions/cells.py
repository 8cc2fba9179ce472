"""Cell value codec: counts stored as 4-byte big-endian signed integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystream.functions._col import as_col


def encode_count(cnt: Column | str) -> Column:
    """Four big-endian bytes of a count.

    A count outside the signed 32-bit range fails the job (whatever the session's ANSI
    setting) instead of silently wrapping or truncating; the mask keeps exactly 32 bits.
    """
    return F.unhex(F.lpad(F.hex(int32(cnt).bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))


def int32(cnt: Column | str) -> Column:
    """The count as it is; one that does not fit 32 bits fails the job."""
    c = as_col(cnt).cast("bigint")
    fits = c.between(F.lit(-(2**31)), F.lit(2**31 - 1))
    return F.when(fits | c.isNull(), c).otherwise(
        F.raise_error(F.concat(F.lit("COUNT_OVERFLOW: count does not fit 32 bits: "), c.cast("string")))
    )


def decode_count(value: Column | str) -> Column:
    """A 4-byte big-endian signed integer, or null when the value is not exactly 4 bytes."""
    value = as_col(value)
    unsigned = F.conv(F.hex(value), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(2**31), unsigned - F.lit(2**32)).otherwise(unsigned)
    return F.when(F.octet_length(value) == 4, signed.cast("int"))


def encode_long(cnt: Column | str) -> Column:
    """Eight big-endian bytes of a number, for totals that can outgrow a count."""
    return F.unhex(F.lpad(F.hex(as_col(cnt).cast("bigint")), 16, "0"))


def decode_long(value: Column | str) -> Column:
    """An 8-byte big-endian signed integer, or null when the value is not exactly 8 bytes."""
    value = as_col(value)
    return F.when(F.octet_length(value) == 8, F.conv(F.hex(value), 16, -10).cast("bigint"))


def is_count(value: Column | str) -> Column:
    """True when a stored value has the 4-byte count layout."""
    return F.coalesce(F.octet_length(as_col(value)) == 4, F.lit(False))
