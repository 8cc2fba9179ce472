"""Text expressions: UTF-8 decoding and the job's single-space tokenizer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystream.functions._col import as_col


def utf8_text(col: Column | str) -> Column:
    """Decode UTF-8 bytes to text, replacing each maximal malformed subpart with U+FFFD.

    A plain ``cast("string")`` keeps malformed bytes and ``decode(.., 'UTF-8')`` throws on
    them; ``make_valid_utf8`` gives the replacement a broker string deserializer applies.
    Null stays null and empty stays empty.
    """
    return F.make_valid_utf8(as_col(col).cast("string"))


def split_like_java(text: Column | str, delimiter: str) -> Column:
    """Split on a single-character delimiter the way ``java.lang.String.split`` does.

    Leading and inner empty items are kept and trailing empty items are dropped, so
    ``''`` gives ``['']`` while a string made only of delimiters gives ``[]``. Nothing is
    trimmed or case-folded. A null input gives null (no items when exploded).
    """
    if len(delimiter) != 1:
        raise ValueError("delimiter must be one character")
    text = as_col(text)
    stripped = F.rtrim(text, F.lit(delimiter))
    pattern = "\\Q" + delimiter + "\\E"
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def words(line: Column | str) -> Column:
    """The words of a line: split on U+0020 only, by the JDK's rules for empty tokens.

    ``'a b a'`` gives a, b, a; ``' a'`` gives '', a; ``'a '`` gives a; ``'a  b'`` gives
    a, '', b; ``''`` gives one empty word and a line of spaces none. Tabs, newlines and
    no-break spaces are ordinary characters. Plain ``split(line, ' ')`` gets the empty
    tokens wrong, so trailing spaces are removed first.
    """
    return split_like_java(line, " ")
