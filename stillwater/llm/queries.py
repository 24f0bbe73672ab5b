"""Each text operator applied to its whole table of a corpus folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stillwater.llm import (
    decontamination,
    html_wrappers,
    language_id,
    mixing,
    quality_grades,
    secret_scan,
    simhash,
    token_counts,
    toxicity,
    vector_search,
)
from stillwater.llm.batches import table


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document: counts, spans and a digest."""
    return secret_scan.secret_digests(table(spark, sf_dir, "documents"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_wrappers.main_texts(table(spark, sf_dir, "pages"))


def tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and word pieces of every document."""
    return token_counts.token_counts(table(spark, sf_dir, "documents"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return vector_search.nearest_of_every(table(spark, sf_dir, "embeddings"))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score and decision of every document."""
    return toxicity.toxicity_scores(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return simhash.fingerprint_groups(table(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return decontamination.contaminated(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def graded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected quality grade of every document and whether to keep it."""
    return quality_grades.quality_grades(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, interleaved by the target weights of their sources."""
    return mixing.mix(table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, and whether it was held out of learning."""
    return language_id.languages(table(spark, sf_dir, "documents"))
