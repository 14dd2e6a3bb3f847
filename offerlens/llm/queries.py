"""The operators applied to whole tables of a folder (``documents``, ``benchmark``, ``labels``, ``pages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.llm.collocations import collocations
from offerlens.llm.decontaminate import contamination_report
from offerlens.llm.line_dedup import line_report
from offerlens.llm.masked_lm import pseudo_likelihood
from offerlens.llm.near_duplicates import near_duplicates
from offerlens.llm.packing import packing_report
from offerlens.llm.page_text import page_texts
from offerlens.llm.quality_classifier import quality_scores
from offerlens.llm.quality_rules import quality_report
from offerlens.llm.repeated_spans import repeat_report
from offerlens.llm.secret_scan import secret_report
from offerlens.llm.token_alignment import alignment_report
from offerlens.llm.url_filter import url_verdicts
from offerlens.sources.tables import read_table


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by kind and places."""
    return secret_report(read_table(spark, root, "documents"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items whose passages occur in documents."""
    return contamination_report(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def quality_classes(spark: SparkSession, root: str) -> DataFrame:
    """A learned quality score for every document."""
    return quality_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as tokens in sequences of equal length."""
    return packing_report(read_table(spark, root, "documents"))


def extracted_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return page_texts(read_table(spark, root, "pages"))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without long strings that occur earlier."""
    return repeat_report(read_table(spark, root, "documents"))


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is under a language model of the corpus."""
    return pseudo_likelihood(read_table(spark, root, "documents"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to allow or block every page by its address."""
    return url_verdicts(read_table(spark, root, "pages"))


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents and the one to keep of each."""
    return near_duplicates(read_table(spark, root, "documents"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    return quality_report(read_table(spark, root, "documents"))


def shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without lines that later documents hold as well."""
    return line_report(read_table(spark, root, "documents"))


def token_groups(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    return alignment_report(read_table(spark, root, "documents"))


def phrases(spark: SparkSession, root: str) -> DataFrame:
    """The strongest collocations of every language."""
    return collocations(read_table(spark, root, "documents"))
