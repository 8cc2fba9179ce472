"""Period and row-key expressions.

A record with time ``t`` (epoch ms) belongs to the period ``[k - 2000, k)`` labelled by its
end ``k = (floor(t / 2000) + 1) * 2000``. The period's row key is ``k`` in decimal followed
by one space and ``ms``, the text form of a streaming batch time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystream import PERIOD_MS
from tallystream.functions._col import as_col

# A row key the job writes: ASCII digits, one space, "ms", and nothing after it
# (\z rather than $, which would also accept a trailing newline).
ROW_KEY_PATTERN = r"^([0-9]+) ms\z"


def epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp column."""
    return F.unix_millis(as_col(ts))


def period_end_ms(ms: Column | str, period_ms: int = PERIOD_MS) -> Column:
    """End of the tumbling period holding ``ms``: start inclusive, end exclusive.

    Integer arithmetic with ``pmod`` floors correctly below zero (-1 gives 0).
    """
    ms = as_col(ms)
    return ms - F.pmod(ms, F.lit(period_ms).cast("bigint")) + F.lit(period_ms).cast("bigint")


def row_key(ms: Column | str) -> Column:
    """Row key of a period: its end in epoch milliseconds, then ``' ms'``."""
    return F.concat(as_col(ms).cast("string"), F.lit(" ms"))


def row_key_is_valid(key: Column | str) -> Column:
    """True when the key is exactly digits, one space and ``ms``."""
    return as_col(key).rlike(ROW_KEY_PATTERN)


def row_key_may_be_in(key: Column | str, start_ms: int | None, stop_ms: int | None) -> Column:
    """True for every valid key with ``start_ms <= time < stop_ms``, and for some others.

    Only plain text comparisons, one range for each number of digits, so that the filter
    reaches the scan of a stored table. Keys with leading zeros always pass.
    """
    key = as_col(key)
    low = max(start_ms or 0, 0)
    high = 10**19 - 1 if stop_ms is None else stop_ms - 1
    found = key.startswith("0")
    for digits in range(1, 20):
        first, last = max(low, 10 ** (digits - 1)), min(high, 10**digits - 1)
        if first <= last:
            found |= (key >= f"{first} ms") & (key <= f"{last} ms")
    return found


def parse_row_key(key: Column | str) -> Column:
    """The key's digits as a BIGINT when the key is valid, else null."""
    key = as_col(key)
    digits = F.regexp_extract(key, ROW_KEY_PATTERN, 1)
    return F.when(row_key_is_valid(key), digits.try_cast("bigint"))
