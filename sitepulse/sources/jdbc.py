"""Relational inputs through Spark's JDBC source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_word_counts(spark: SparkSession, url: str, table: str = "wordcount",
                     properties: dict[str, str] | None = None) -> DataFrame:
    """The relational word count table as ``word, wordcount``."""
    df = spark.read.jdbc(url, table, properties=properties or {})
    return df.select(F.col("word").cast("string"), F.col("wordcount").cast("bigint"))


def stored_count(spark: SparkSession, url: str, word: str, table: str = "wordcount",
                 properties: dict[str, str] | None = None) -> DataFrame:
    """Rows of one word; the filter is pushed into the database query."""
    return read_word_counts(spark, url, table, properties).where(F.col("word") == word)
