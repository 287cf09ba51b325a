"""Text-stream operators: tokens, word counts, blacklist filtering, bodies.

The tokenizer splits at every U+0020 and drops trailing empty tokens (see
:func:`sitepulse.functions.text.split_tokens`).  A batch is the epoch-aligned
5-second interval of a line's arrival time.  Word counts aggregate on the map
side, so the heavy head of the word distribution is combined before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitepulse.functions.dates import batch_start, utc_day
from sitepulse.functions.text import decode_body, nth_field, split_tokens
from sitepulse.operators.leaderboards import top_n

TEXT_SOURCES = ("file", "socket", "kafka")


def line_tokens(lines: DataFrame) -> DataFrame:
    """One row per token: ``line_id, pos, token``."""
    return lines.select("line_id", F.posexplode(split_tokens(F.col("value"))).alias("pos", "token"))


def words(lines: DataFrame, time_col: str = "arrived_at") -> DataFrame:
    """``batch_start, word`` for every token of every line."""
    return lines.select(batch_start(F.col(time_col)).alias("batch_start"),
                        F.explode(split_tokens(F.col("value"))).alias("word"))


def select_sources(lines: DataFrame, sources: Iterable[str] = TEXT_SOURCES) -> DataFrame:
    return lines.where(F.col("source").isin(*list(sources)))


def batch_word_count(lines: DataFrame, time_col: str = "arrived_at") -> DataFrame:
    """Occurrences of each exact token within each 5-second batch."""
    return (words(lines, time_col).groupBy("batch_start", "word")
            .agg(F.count(F.lit(1)).alias("total")))


def word_totals(lines: DataFrame) -> DataFrame:
    """Occurrences of each exact token over all lines."""
    return (lines.select(F.explode(split_tokens(F.col("value"))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("total")))


def running_totals(batch_counts: DataFrame) -> DataFrame:
    """Per batch and word of that batch: occurrences so far, in batch order.

    The window is partitioned by word and ordered by batch start; a word's
    partition holds one row per batch in which it occurs, which is bounded
    by the number of 5-second intervals, not by the volume of text.
    """
    w = (Window.partitionBy("word").orderBy("batch_start")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return batch_counts.select("batch_start", "word", F.sum("total").over(w).alias("running_total"))


def top_words(lines: DataFrame, n: int = 10) -> DataFrame:
    return top_n(word_totals(lines), "word", "total", n)


def approx_distinct_words(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct tokens per UTC day of arrival."""
    return (lines.select(utc_day(F.col("arrived_at")).alias("day"),
                         F.explode(split_tokens(F.col("value"))).alias("word"))
            .groupBy("day").agg(F.approx_count_distinct("word", rsd).cast("double").alias("words")))


def decode_bodies(agent_events: DataFrame) -> DataFrame:
    """Binary agent bodies to trimmed text lines."""
    return agent_events.select("event_id", decode_body(F.col("body")).alias("line"))


def agent_body_word_count(agent_events: DataFrame) -> DataFrame:
    """Word count per 5-second batch of ``received_at`` over decoded bodies."""
    lines = agent_events.select(F.col("received_at"), decode_body(F.col("body")).alias("value"))
    return batch_word_count(lines, "received_at")


def name_field(value, sep: str = ","):
    """Text between the first and second ``sep`` (or the line end); null
    when the line has no ``sep``."""
    return nth_field(value, sep, 1)


def blocked(blacklist: DataFrame) -> DataFrame:
    """Distinct non-null blocked names."""
    return blacklist.where(F.col("name").isNotNull()).select("name").distinct()


def filter_blacklist(lines: DataFrame, blacklist: DataFrame, sep: str = ",") -> DataFrame:
    """Lines whose name field is not blocked, each kept as often as it occurs.

    A left-anti join on the exact name (case-sensitive, untrimmed).  The
    blacklist is a small lookup table; Spark broadcasts it when its measured
    size is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles
    otherwise.
    """
    keyed = lines.withColumn("_name", name_field(F.col("value"), sep))
    names = blocked(blacklist).withColumnRenamed("name", "_name")
    return keyed.join(names, "_name", "left_anti").drop("_name")


def blacklist_hits(lines: DataFrame, blacklist: DataFrame, sep: str = ",") -> DataFrame:
    """Per distinct blocked name, the number of lines it removes (0 if none)."""
    counts = (lines.select(name_field(F.col("value"), sep).alias("name"))
              .where(F.col("name").isNotNull())
              .join(blocked(blacklist), "name", "left_semi")
              .groupBy("name").agg(F.count(F.lit(1)).alias("_n")))
    return (blocked(blacklist).join(counts, "name", "left")
            .select("name", F.coalesce("_n", F.lit(0)).cast("bigint").alias("removed_lines")))


def append_word_counts(stored: DataFrame, batch_counts: DataFrame) -> DataFrame:
    """Word count table after appending one row per (batch, word)."""
    return stored.select("word", "wordcount").unionByName(
        batch_counts.select("word", F.col("total").cast("bigint").alias("wordcount")))


def upsert_word_totals(stored: DataFrame, totals: DataFrame) -> DataFrame:
    """Word count table after overwriting counts with running totals.

    Stored rows of words in ``totals`` get the total (duplicates all do);
    other stored rows stay; words without a stored row get one new row.
    """
    t = totals.select("word", F.col("total").cast("bigint").alias("_t"))
    updated = (stored.select("word", "wordcount").join(t, "word", "left")
               .select("word", F.coalesce("_t", "wordcount").alias("wordcount")))
    new = t.join(stored.select("word"), "word", "left_anti").select("word", F.col("_t").alias("wordcount"))
    return updated.unionByName(new)


def stored_word_count(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Stored rows whose word occurs as a token of the lines."""
    tokens = lines.select(F.explode(split_tokens(F.col("value"))).alias("word")).distinct()
    return stored.select("word", "wordcount").join(tokens, "word", "left_semi")
