"""Jobs that find spikes and that correct or shorten the stored counts."""

import os
import random
from collections import Counter, defaultdict

import pytest

from tallystream.functions.cells import decode_count, decode_long, encode_long
from tallystream.operators.records import count_words, word_rows
from tallystream.operators.repair import repair_cells
from tallystream.operators.spikes import word_spikes
from tallystream.sinks import retention

HOUR = retention.HOUR_MS
CELLS = "row_key string, family string, qualifier string, value binary, batch_id long"


@pytest.mark.parametrize("stretch", [1, 7, 1024])
def test_spikes_equal_brute_force(spark, stretch):
    rng = random.Random(4)
    counts = defaultdict(dict)
    for period in range(150):
        # "often" stands in every period, "rare" in few.
        for word, chance in (("often", 1), ("rare", 0.1), ("", 0.4)):
            for topic in ("b", "a", "c"):
                if rng.random() < chance:
                    n = rng.choice([1, 2, 5, 5, 60])
                    counts[word, period * 2000 - 100_000][topic] = n
    rows = [(t, topic, w, n) for (w, t), by in counts.items() for topic, n in by.items()]
    total = {k: sum(by.values()) for k, by in counts.items()}
    want = set()
    for (word, time), by in counts.items():
        before = sum(total.get((word, time - 2000 * i), 0) for i in range(1, 31))
        if total[word, time] >= 10 and 6 * total[word, time] >= before:
            topic = min(by, key=lambda t: (-by[t], t))
            want.add((time, word, total[word, time], before, topic, by[topic]))
    df = spark.createDataFrame(rows, "batch_time_ms long, topic string, word string, cnt long")
    found = word_spikes(df, stretch=stretch).collect()
    assert len(found) == len(want) > 10
    assert {tuple(r) for r in found} == want


def ledger_of(spark, rows):
    return spark.createDataFrame(
        [(batch, "t1", 0, start, end) for batch, start, end in rows],
        "batch_time_ms long, topic string, partition int, from_offset long, until_offset long",
    )


def cell_rows(spark, rows):
    data = [(k, "word_counts", w, bytes.fromhex(v), b) for k, w, v, b in rows]
    return spark.createDataFrame(data, CELLS)


def test_repair(spark):
    rows = [
        ("1000 ms", "a", "00000001", 1),
        ("1000", "a", "00000002", 1),  # gives way to the complete key above
        ("1000", "a", "00000003", 2),
        ("3000", "b", "00000000000000FF", 1),
        ("3000 ms", "c", "FFFFFFFFFFFFFFFE", 1),
        ("3000 ms", "d", "0000000100000000", 1),  # doesn't fit 4 bytes
        ("3000 ms", "e", "", 1),
        ("5000 ms", "f", "", 1),
        ("5000", "f", "00000004", 1),  # the complete key can't be read
        ("x ms", "g", "00000001", 1),
        ("7000\n", "h", "00000001", 1),
    ]
    checked = repair_cells(cell_rows(spark, rows + rows[:3])).collect()
    found = {r.status: set() for r in checked}
    for r in checked:
        found[r.status].add((r.row_key, r.qualifier, bytes(r.value).hex().upper(), r.batch_id))
    assert len(checked) == len(rows)
    assert found["readable"] == {
        ("1000 ms", "a", "00000001", 1), ("1000 ms", "a", "00000003", 2), ("3000 ms", "b", "000000FF", 1),
        ("3000 ms", "c", "FFFFFFFE", 1), ("5000 ms", "f", "00000004", 1),
    }
    assert found["replaced"] == {("1000 ms", "a", "00000002", 1)}
    again = repair_cells(cell_rows(spark, found["readable"])).collect()
    assert {(r.row_key, r.qualifier, bytes(r.value).hex().upper(), r.batch_id) for r in again} == found["readable"]
    assert {r.status for r in again} == {"readable"}


def test_long_codec(spark):
    numbers = [0, 1, -1, 2**40, -(2**63), 2**63 - 1]
    df = spark.createDataFrame([(n,) for n in numbers], "n long")
    assert [r[0] for r in df.select(decode_long(encode_long("n"))).collect()] == numbers


def totals(table):
    return {(r.grain, r.end_ms, r.word): r.total for r in retention.tiers(table).collect()}
