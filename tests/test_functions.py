"""Column expressions: tokens, period edges, cell encoding, UTF-8 repair, row keys."""

import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallystream.functions import (
    decode_count,
    encode_count,
    parse_row_key,
    period_end_ms,
    row_key,
    row_key_is_valid,
    split_like_java,
    utf8_text,
    words,
)


def java_split(s: str, sep: str) -> list[str]:
    """``String.split`` with one literal character and limit 0."""
    parts = s.split(sep)
    if len(parts) == 1:
        return parts
    while parts and parts[-1] == "":
        parts.pop()
    return parts


TOKEN_CASES = [
    ("a b a", ["a", "b", "a"]),
    ("", [""]),
    (" ", []),
    ("   ", []),
    (" a", ["", "a"]),
    ("a ", ["a"]),
    ("a  b", ["a", "", "b"]),
    ("  a  ", ["", "", "a"]),
    ("a\tb", ["a\tb"]),
    ("a\nb c", ["a\nb", "c"]),
    ("a \n", ["a", "\n"]),
    ("A a a.", ["A", "a", "a."]),
    ("é é", ["é", "é"]),
    ("a b", ["a b"]),
]


def test_token_fixtures(spark):
    df = spark.createDataFrame([(s,) for s, _ in TOKEN_CASES], "line string")
    got = {r["line"]: r["w"] for r in df.select("line", words("line").alias("w")).collect()}
    for line, expected in TOKEN_CASES:
        assert got[line] == expected, line
        assert java_split(line, " ") == expected


def test_null_line_gives_no_words(spark):
    df = spark.createDataFrame([(None,)], "line string")
    assert df.select(F.explode(words("line"))).count() == 0


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="a \n\t ", max_size=6), min_size=1, max_size=30))
def test_tokens_equal_java_split(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r["w"] for r in df.select(words("line").alias("w")).collect()]
    assert got == [java_split(s, " ") for s in lines]
    # Law: joining a line's words with single spaces gives the line without trailing spaces.
    for s, w in zip(lines, got):
        assert " ".join(w) == (s.rstrip(" ") if s.rstrip(" ") or s == "" else "")


def test_all_short_strings_match_java_split(spark):
    alphabet = ["a", " ", "\n", "\t", " "]
    lines = [""]
    frontier = [""]
    for _ in range(5):
        frontier = [p + c for p in frontier for c in alphabet]
        lines += frontier
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r["w"] for r in df.select(words("line").alias("w")).collect()]
    wrong = [s for s, w in zip(lines, got) if w != java_split(s, " ")]
    assert len(lines) == 3906
    assert wrong == []


@pytest.mark.parametrize(
    "text,expected",
    [("a,b,,a", ["a", "b", "", "a"]), ("", [""]), (",", []), (",a,", ["", "a"]), (" a , b", [" a ", " b"])],
)
def test_split_like_java_commas(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(split_like_java("s", ",").alias("x")).first()["x"] == expected


@pytest.mark.parametrize(
    "cnt,hexed",
    [(1, "00000001"), (255, "000000FF"), (256, "00000100"), (2147483647, "7FFFFFFF")],
)
def test_encode_count(spark, cnt, hexed):
    df = spark.createDataFrame([(cnt,)], "cnt bigint")
    row = df.select(F.hex(encode_count("cnt")).alias("h"), decode_count(encode_count("cnt")).alias("d")).first()
    assert row["h"] == hexed
    assert row["d"] == cnt


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_encode_count_overflow_fails(spark, ansi):
    df = spark.createDataFrame([(2147483648,)], "cnt bigint")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception, match="COUNT_OVERFLOW"):
            df.select(encode_count("cnt")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


@pytest.mark.parametrize(
    "hexed,expected",
    [("00000001", 1), ("FFFFFFFF", -1), ("80000000", -2147483648), ("", None), ("0000000000000001", None), ("0001", None)],
)
def test_decode_count(spark, hexed, expected):
    df = spark.createDataFrame([(hexed,)], "h string").select(F.unhex("h").alias("v"))
    assert df.select(decode_count("v").alias("c")).first()["c"] == expected


@pytest.mark.parametrize(
    "t,key",
    [(1560335058000, "1560335060000 ms"), (1560335059999, "1560335060000 ms"), (1560335060000, "1560335062000 ms"), (-1, "0 ms"), (0, "2000 ms")],
)
def test_period_edges(spark, t, key):
    df = spark.createDataFrame([(t,)], "t bigint")
    assert df.select(row_key(period_end_ms("t")).alias("k")).first()["k"] == key


# Deliberately malformed byte strings, made up for the test.
@pytest.mark.parametrize(
    "raw,fixed",
    [("61FF62", "61EFBFBD62"), ("C3", "EFBFBD"), ("E2822061", "EFBFBD2061"), ("C0AF", "EFBFBDEFBFBD"), ("EDA080", "EFBFBDEFBFBDEFBFBD"), ("", "")],
)
def test_malformed_utf8(spark, raw, fixed):
    df = spark.createDataFrame([(raw,)], "h string").select(F.unhex("h").alias("v"))
    assert df.select(F.hex(F.encode(utf8_text("v"), "UTF-8")).alias("x")).first()["x"] == fixed


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=20))
def test_valid_utf8_round_trips(spark, texts):
    data = [(t.encode("utf-8", "surrogatepass"),) for t in texts if not any(0xD800 <= ord(c) <= 0xDFFF for c in t)]
    if not data:
        return
    df = spark.createDataFrame(data, "v binary")
    out = [bytes(r["b"]) for r in df.select(F.encode(utf8_text("v"), "UTF-8").alias("b")).collect()]
    assert out == [d[0] for d in data]


@pytest.mark.parametrize(
    "key,valid,ms",
    [("1772438402000 ms", True, 1772438402000), ("1772438402000", False, None), ("177243840200 ms", True, 177243840200), ("12 ms\n", False, None), (" 12 ms", False, None), ("12  ms", False, None), ("0 ms", True, 0)],
)
def test_row_keys(spark, key, valid, ms):
    df = spark.createDataFrame([(key,)], "k string")
    row = df.select(row_key_is_valid("k").alias("v"), parse_row_key("k").alias("m")).first()
    assert row["v"] is valid and row["m"] == ms


def test_words_keep_case_and_punctuation(spark):
    df = spark.createDataFrame([("OK Ok ok ok. " + string.punctuation,)], "line string")
    assert df.select(words("line").alias("w")).first()["w"] == ["OK", "Ok", "ok", "ok.", string.punctuation]
