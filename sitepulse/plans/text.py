"""Batch jobs over text lines, agent bodies and access lines."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from sitepulse.operators import text as t
from sitepulse.sources.tables import (
    ACCESS_LINES,
    AGENT_EVENTS,
    BLOCKED_NAMES,
    TEXT_LINES,
    WORDCOUNT_ROWS,
    read_table,
)


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, TEXT_LINES)


def line_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Every token of every text line with its position."""
    return t.line_tokens(_lines(spark, base))


def top_words(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The N most frequent words of all text lines."""
    return t.top_words(_lines(spark, base), n)


def approx_distinct_words(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct words per UTC day of arrival."""
    return t.approx_distinct_words(_lines(spark, base), rsd)


def word_totals(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every word over all text lines."""
    return t.word_totals(_lines(spark, base))


def batch_word_count(spark: SparkSession, base: str,
                     sources: Iterable[str] = t.TEXT_SOURCES) -> DataFrame:
    return t.batch_word_count(t.select_sources(_lines(spark, base), sources))


def decode_bodies(spark: SparkSession, base: str) -> DataFrame:
    """Agent event bodies decoded to trimmed text lines."""
    return t.decode_bodies(read_table(spark, base, AGENT_EVENTS))


def blacklist_hits(spark: SparkSession, base: str, sep: str = ",") -> DataFrame:
    """Per blocked name, the number of access lines it removes."""
    return t.blacklist_hits(read_table(spark, base, ACCESS_LINES), read_table(spark, base, BLOCKED_NAMES), sep)


def stored_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Stored word-count rows of the words that occur in the text lines."""
    return t.stored_word_count(read_table(spark, base, WORDCOUNT_ROWS), _lines(spark, base))
