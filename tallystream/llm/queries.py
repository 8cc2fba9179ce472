"""The corpus operators applied to whole stored tables: ``job(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.collocations import find_collocations
from tallystream.llm.decontamination import find_leaks
from tallystream.llm.filter_audit import audit_filters
from tallystream.llm.jaccard_join import jaccard_components
from tallystream.llm.language_id import predict_language, train_language_model
from tallystream.llm.license_scan import find_licenses
from tallystream.llm.nearest import NearestIndex
from tallystream.llm.packing import pack_documents
from tallystream.llm.quality_rules import score_documents
from tallystream.llm.secret_scan import find_secrets
from tallystream.llm.substring_dedup import remove_repeated_passages
from tallystream.llm.token_counts import count_tokens
from tallystream.llm.token_files import token_file_summary, write_token_files
from tallystream.plans.common import table_path, work_dir


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the documents labelled as good and not toxic."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return labels.where("quality = 1 and toxic = 0").select("doc_id")


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that 20-word passages from earlier places cover, removed."""
    return remove_repeated_passages(documents(spark, tables_dir), with_text=False)


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document: counts of the three basic kinds, and where all kinds stand.

    ``base_sha256`` is the digest of the basic kinds' spans, written as in ``spans``.
    """
    basic = ("assign", "access", "hex")
    found = find_secrets(documents(spark, tables_dir))
    of_basic_kind = F.filter("secrets", lambda s: s.kind.isin(*basic))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")

    def written(spans):
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
        )

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in basic),
        F.sha2(written(of_basic_kind), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and unigram tokens of each document."""
    return count_tokens(documents(spark, tables_dir))


def jaccard_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by shingle sets that overlap by three quarters."""
    return jaccard_components(documents(spark, tables_dir))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of all documents written to packed files, and summed up from them."""
    folder = work_dir(spark, "token-files")
    write_token_files(documents(spark, tables_dir), folder)
    return token_file_summary(spark, folder)


def best_fit_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents, measured in unigram tokens, dealt to training sequences."""
    return pack_documents(count_tokens(documents(spark, tables_dir)))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and quality verdict of each document."""
    scored = score_documents(documents(spark, tables_dir), trusted_documents(spark, tables_dir))
    return scored.select("document.doc_id", *scored.drop("document").columns)


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document; a fifth of the labelled ones is held out of training."""
    docs = documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model, languages = train_language_model(docs.where(~held_out))
    found = predict_language(docs, model, languages)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold test items, whole or edited."""
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return find_leaks(documents(spark, tables_dir), items)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that documents state."""
    return find_licenses(documents(spark, tables_dir))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    index = NearestIndex(spark.read.parquet(table_path(tables_dir, "embeddings")), k=5)
    return index.search(F.col("vec_id") % 50 == 0)


def filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return audit_filters(documents(spark, tables_dir), labels, part="source")


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return find_collocations(documents(spark, tables_dir))
