"""Jobs of (spark, root) that apply the text operators to the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careweave.llm import (
    byte_bpe,
    collocations,
    decontamination,
    kneser_ney,
    language_id,
    line_dedup,
    ngram_join,
    page_text,
    quality_rules,
    secret_scan,
    substring_dedup,
    toxicity,
    whitening,
)
from careweave.sources.tables import read_table


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return byte_bpe.encoding_digests(read_table(spark, root, "documents"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Each document and benchmark item that it holds up to a few edits."""
    return decontamination.benchmark_matches(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document."""
    return language_id.language_report(read_table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of each document."""
    return toxicity.toxicity_report(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts, posterior and verdict of each document."""
    return quality_rules.judge_quality(read_table(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document."""
    return secret_scan.secret_report(read_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Each document without passages of 13 words or more that an earlier one holds."""
    return substring_dedup.repeat_report(read_table(spark, root, "documents"))


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return ngram_join.similar_documents(read_table(spark, root, "documents"), words=3, percent=90)


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that nearly repeat an earlier line of any document."""
    return line_dedup.repeated_lines(read_table(spark, root, "documents"))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Language-model score of each document."""
    return kneser_ney.score_report(read_table(spark, root, "documents"))


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Phrases of each language whose words belong together."""
    return collocations.collocations(read_table(spark, root, "documents"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings along their main directions, at variance one."""
    return whitening.whitened_embeddings(read_table(spark, root, "embeddings"))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each web page."""
    return page_text.extract_main_text(read_table(spark, root, "pages"))
