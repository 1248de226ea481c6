"""Jobs over whole tables: each takes (spark, tables_dir) and applies one operator."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from cohortspark.llm.byte_bpe import read_ranks, token_report
from cohortspark.llm.exact_dedup import deduplicate
from cohortspark.llm.language_id import language_report
from cohortspark.llm.near_dedup import near_duplicates
from cohortspark.llm.personal_data import personal_data_report
from cohortspark.llm.piece_bpe import piece_report, read_model
from cohortspark.llm.secret_scan import secret_report
from cohortspark.llm.source_mix import mix_report
from cohortspark.llm.training_order import training_shards
from cohortspark.llm.url_filter import filter_urls, rule_report

#: Allowed and blocked parts of the web: (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(tables_dir, "documents.parquet"))


def read_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(tables_dir, "pages.parquet"))


def url_rules(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(URL_RULES, "host string, path string, verdict string")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path, fitting rule and verdict."""
    return filter_urls(read_pages(spark, tables_dir), url_rules(spark))


def url_rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages and hosts that each url rule decides, to see which rules do the work."""
    return rule_report(read_pages(spark, tables_dir), url_rules(spark))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and positions of secrets in every document."""
    return secret_report(read_documents(spark, tables_dir))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and positions of personal data in every document."""
    return personal_data_report(read_documents(spark, tables_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from every document by the mix of sources."""
    return mix_report(read_documents(spark, tables_dir))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of equal texts, and which of them stays."""
    return deduplicate(read_documents(spark, tables_dir))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group by shared three-word shingles at a similarity of 0.85."""
    return near_duplicates(read_documents(spark, tables_dir), words=3, percent=85)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return language_report(read_documents(spark, tables_dir))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digests of every document's tokens."""
    return token_report(read_documents(spark, tables_dir), read_ranks())


def token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as fixed-length token sequences in training order."""
    return training_shards(read_documents(spark, tables_dir), read_ranks())


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digests of every document's SentencePiece tokens."""
    return piece_report(read_documents(spark, tables_dir), read_model())
