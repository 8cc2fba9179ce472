"""The quality verdict on labelled documents that are left out of the trusted ones."""

from pyspark.sql import functions as F

from tallystream.llm.quality_rules import score_documents
from tests.conftest import tables


def test_junk_fails_and_clean_documents_pass(spark):
    docs, labels = (spark.read.parquet(f"{tables('sf0.1')}/{t}.parquet") for t in ("documents", "labels"))
    labels = labels.dropDuplicates(["doc_id"])
    left_out = F.col("doc_id") % 3 == 0
    trusted = labels.where((F.col("quality") == 1) & (F.col("toxic") == 0) & ~left_out)
    scored = score_documents(docs.repartition(8), trusted).where("not base_failed")
    judged = scored.select("document.doc_id", "kept").join(labels.where(left_out), "doc_id")
    n = {(r.quality, r.kept): r["count"] for r in judged.groupBy("quality", "kept").count().collect()}
    assert n[1, True] > 500 and n.get((1, False), 0) <= 0.01 * n[1, True]
    assert n[0, False] > 50 and n.get((0, True), 0) <= 0.05 * n[0, False]
