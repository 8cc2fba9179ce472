"""The corpus pipeline over a small corpus made up for the test."""

import random

import pytest

import corpus_pipeline
from tallystream.plans.common import table_path

ITEM = "which of the seven rivers that cross the old plain was the first to be named by sailors"
# A made-up credential.
SECRET = "password = Zx81kQpLm20aTTs"


def clean_texts(n):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(300)]
    return [" ".join(rng.choices(words, k=120)) for _ in range(n)]


def run(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(table_path(folder, "documents"))
    labels = [(i, 1, 0) for i in range(30)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        table_path(folder, "labels")
    )
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        table_path(folder, "benchmark")
    )
    return corpus_pipeline.run(spark, folder)


@pytest.mark.parametrize("extra", ["", ", n_chars long, license string"])
def test_clean_documents_are_packed_once(spark, scratch, extra):
    texts = clean_texts(42)
    rows = [*enumerate(texts[:40])]
    rows += [
        (100, texts[3]),  # an exact copy
        (101, texts[4] + " end"),  # a near copy
        (102, texts[40] + " " + ITEM + " " + texts[40][:50]),
        (103, "too short"),
        (104, None),
        (105, texts[41] + " " + SECRET),
        (7, texts[7]),  # a repeated row
    ]
    if extra:
        rows = [(*row, 1, None) for row in rows]
    packed = run(spark, scratch, rows, "doc_id long, text string" + extra).collect()
    assert sorted(r.doc_id for r in packed) == [*range(40), 105]


def test_empty_table(spark, scratch):
    assert run(spark, scratch, [], "doc_id long, text string").count() == 0
