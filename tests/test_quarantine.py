"""Bad records are set aside, and all others are counted."""

import os

from tallystream.plans.monitoring import count_good_records
from tests.records import record_rows, records_df


def test_good_records_are_counted(spark, scratch):
    # Made-up records: malformed text, no value, no words, a copy, and one without a time.
    rows = record_rows(["a b", b"\xff a", None, "  ", "a"])
    rows.append(rows[0])
    untimed = (*record_rows(["a"], start_ms=-1, first_offset=9)[0][:-1], -1)
    bad, counts = count_good_records(
        records_df(spark, [*rows, untimed]), os.path.join(scratch, "checked")
    )
    assert {(r["offset"], *r["reasons"]) for r in bad.collect()} == {
        (1, "bad_utf8"), (2, "null_value"), (3, "no_words"), (9, "no_time"),
    }
    assert {(r["word"], r["cnt"]) for r in counts.collect()} == {("a", 2), ("b", 1)}


def test_nothing_to_check(spark, scratch):
    bad, counts = count_good_records(records_df(spark, []), os.path.join(scratch, "checked"))
    assert bad.count() == counts.count() == 0
