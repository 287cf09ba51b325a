"""Streaming jobs run over the stored tables.

Each job replays a table through the file stream source from its earliest
record, runs the streaming query until the available input is drained, and
returns the job's result table read back from its sink.  Sinks and
checkpoints live in a fresh folder under the session's checkpoint folder,
so every call is a complete, independent run; pass ``run_dir`` to resume an
earlier run from its checkpoint instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitepulse.operators import text as t
from sitepulse.operators.counters import compare_counters
from sitepulse.session import new_run_dir
from sitepulse.sources.tables import (
    ACCESS_LINES,
    AGENT_EVENTS,
    BLOCKED_NAMES,
    SITE_MESSAGES,
    TEXT_LINES,
    WORDCOUNT_ROWS,
    read_table,
    stream_table,
)
from sitepulse.streaming import event_archive as ea
from sitepulse.streaming import site_metrics as sm
from sitepulse.streaming import text_streams as ts
from sitepulse.streaming.runner import AVAILABLE_NOW, run_available

# Replays read at most this many files per micro-batch (about 128 GB with
# 128 MB files), so draining a large table runs as a series of bounded
# micro-batches rather than one batch holding the whole table.
MAX_FILES_PER_TRIGGER = 1000


def _stream(spark: SparkSession, base: str, name: str) -> DataFrame:
    return stream_table(spark, base, name, max_files_per_trigger=MAX_FILES_PER_TRIGGER)


def _run_dir(spark: SparkSession, name: str, run_dir: str | None) -> str:
    return run_dir or new_run_dir(spark, name)


def _stream_in_batches(spark: SparkSession, base: str, name: str, run_dir: str, time_col: str,
                       batches: int = 4) -> DataFrame:
    """Replay a table in several micro-batches, also if it is stored in fewer files.

    Such a table is first laid out in the run's folder by time of arrival.
    """
    table = read_table(spark, base, name)
    files = len(table.inputFiles())
    if files < batches:
        table.repartitionByRange(batches, time_col).write.mode("errorifexists").parquet(f"{run_dir}/{name}.parquet")
        base, files = run_dir, len(spark.read.parquet(f"{run_dir}/{name}.parquet").inputFiles())
    return stream_table(spark, base, name, table.schema, min(-(-files // batches), MAX_FILES_PER_TRIGGER))


def run_site_metrics(spark: SparkSession, base: str, run_dir: str | None = None,
                     refresh_seconds: float = 3600.0, top_n: int = 10,
                     trigger: dict | None = None) -> str:
    """Run the site metrics stream over ``site_messages``; returns its folder."""
    out = _run_dir(spark, "site-metrics", run_dir)
    # One de-duplication state partition per core of the cluster.
    cfg = sm.SiteStreamConfig(out_dir=out, checkpoint=f"{out}/_checkpoint",
                              refresh_seconds=refresh_seconds, top_n=top_n,
                              state_partitions=spark.sparkContext.defaultParallelism)
    messages = _stream(spark, base, SITE_MESSAGES)
    run_available(sm.start_site_metrics(spark, messages, cfg, trigger or AVAILABLE_NOW))
    return out


def site_metrics_stream(spark: SparkSession, base: str) -> DataFrame:
    """The counter store after streaming all site messages."""
    return sm.read_site_counters(spark, run_site_metrics(spark, base))


def counter_store_compaction(spark: SparkSession, base: str) -> DataFrame:
    """Every counter as read from the site stream's log and, after its compaction, from the snapshot alone."""
    out = new_run_dir(spark, "counter-log")
    cfg = sm.SiteStreamConfig(out_dir=out, checkpoint=f"{out}/_checkpoint", refresh_seconds=float("inf"),
                              state_partitions=spark.sparkContext.defaultParallelism)
    messages = _stream_in_batches(spark, base, SITE_MESSAGES, out, "kafka_ts")
    run_available(sm.start_site_metrics(spark, messages, cfg, AVAILABLE_NOW))
    logged = sm.read_site_counters(spark, out)  # the log stays where it is
    sm.compact_site_counters(spark, out)
    return compare_counters(logged, sm.read_site_counters(spark, out), "before", "after")


def event_archive(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Archive all valid events by day and type as a stream, and report each part of the archive."""
    out = _run_dir(spark, "event-archive", run_dir)
    run_available(ea.start_event_archive(
        spark, _stream(spark, base, SITE_MESSAGES), f"{out}/events", f"{out}/_checkpoint", AVAILABLE_NOW,
        state_partitions=spark.sparkContext.defaultParallelism))
    return ea.archive_report(ea.read_archive(spark, f"{out}/events"))


def leaderboard_refresh_stream(spark: SparkSession, base: str) -> DataFrame:
    """The last leaderboards that the site metrics stream exported: board, rank, line, batch_id.

    The stream exports after its first micro-batch and then at most once an
    hour; ``batch_id`` is the micro-batch after which it did.  Ranks are
    recomputed from the lines (count descending, key ascending), which is the
    order the export wrote them in.
    """
    out = run_site_metrics(spark, base)
    batch_id = sm.last_refresh(spark, out)[1]
    boards = []
    for name in ("articles", "searches"):
        lines = spark.read.text(f"{out}/{sm.BOARDS}/{name}")
        boards.append(lines.select(F.lit(name).alias("board"), F.col("value").alias("line")))
    lines = boards[0].unionByName(boards[1])
    count = F.regexp_extract("line", r",(-?[0-9]+)$", 1).cast("bigint")
    key = F.regexp_replace("line", r",-?[0-9]+$", "")
    w = Window.partitionBy("board").orderBy(count.desc(), key.asc())
    return lines.select("board", F.row_number().over(w).alias("rank"), "line", F.lit(batch_id).cast("long").alias("batch_id"))


def _text_lines(spark: SparkSession, base: str, sources=t.TEXT_SOURCES) -> DataFrame:
    return t.select_sources(_stream(spark, base, TEXT_LINES), sources)


def batch_word_count(spark: SparkSession, base: str, sources=t.TEXT_SOURCES,
                     run_dir: str | None = None) -> DataFrame:
    """Words per 5-second batch, computed by streaming the text lines."""
    out = _run_dir(spark, "batch-word-count", run_dir)
    run_available(ts.batch_word_counts_stream(_text_lines(spark, base, sources), f"{out}/counts",
                                              f"{out}/_checkpoint", AVAILABLE_NOW))
    return ts.read_batch_counts(spark, f"{out}/counts")


def sql_word_count(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """As :func:`batch_word_count`, answered by SQL over a per-batch view."""
    out = _run_dir(spark, "sql-word-count", run_dir)
    run_available(ts.sql_word_counts_stream(_text_lines(spark, base), f"{out}/counts",
                                            f"{out}/_checkpoint", AVAILABLE_NOW))
    return ts.read_batch_counts(spark, f"{out}/counts")


def agent_body_word_count(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Words per 5-second batch of agent event bodies."""
    out = _run_dir(spark, "agent-word-count", run_dir)
    lines = ts.agent_lines(_stream(spark, base, AGENT_EVENTS))
    run_available(ts.batch_word_counts_stream(lines, f"{out}/counts", f"{out}/_checkpoint",
                                              AVAILABLE_NOW, time_col="received_at"))
    return ts.read_batch_counts(spark, f"{out}/counts")


def running_word_count(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Running total of every word, state kept in the stream's checkpoint."""
    out = _run_dir(spark, "running-word-count", run_dir)
    run_available(ts.running_word_count_stream(_text_lines(spark, base), f"{out}/updates",
                                               f"{out}/_checkpoint", AVAILABLE_NOW))
    return ts.read_running_totals(spark, f"{out}/updates")


def running_word_count_updates(spark: SparkSession, base: str) -> DataFrame:
    """Running totals after each 5-second batch for the words it changed."""
    return t.running_totals(batch_word_count(spark, base))


def word_counts_append(spark: SparkSession, base: str, run_dir: str | None = None,
                       write: ts.WriteRows | None = None) -> DataFrame:
    """The word count table after appending every batch's counts, which ``write`` gets too."""
    out = _run_dir(spark, "word-counts-append", run_dir)
    stored = read_table(spark, base, WORDCOUNT_ROWS)
    run_available(ts.word_table_stream(_text_lines(spark, base), f"{out}/log",
                                       f"{out}/_checkpoint", AVAILABLE_NOW, "append", write))
    return ts.read_word_table(spark, f"{out}/log", stored, "append")


def word_totals_upsert(spark: SparkSession, base: str, run_dir: str | None = None,
                       write: ts.WriteRows | None = None) -> DataFrame:
    """The word count table after upserting every batch's running totals, which ``write`` gets too."""
    out = _run_dir(spark, "word-totals-upsert", run_dir)
    stored = read_table(spark, base, WORDCOUNT_ROWS)
    run_available(ts.word_table_stream(_text_lines(spark, base), f"{out}/log",
                                       f"{out}/_checkpoint", AVAILABLE_NOW, "upsert", write))
    return ts.read_word_table(spark, f"{out}/log", stored, "upsert")


def blacklist_filter_stream(spark: SparkSession, base: str, sep: str = ",",
                            run_dir: str | None = None) -> DataFrame:
    """Access lines that pass the blacklist, filtered as a stream."""
    out = _run_dir(spark, "blacklist-filter", run_dir)
    lines = _stream(spark, base, ACCESS_LINES)
    blacklist = read_table(spark, base, BLOCKED_NAMES)
    run_available(ts.blacklist_filter_stream(lines, blacklist, f"{out}/kept", f"{out}/_checkpoint",
                                             AVAILABLE_NOW, sep))
    return spark.read.parquet(f"{out}/kept")


def batch_record_count(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Site message records per 5-second arrival batch, counted as a stream."""
    out = _run_dir(spark, "record-count", run_dir)
    messages = _stream(spark, base, SITE_MESSAGES)
    run_available(ts.record_counts_stream(messages, f"{out}/counts", f"{out}/_checkpoint", AVAILABLE_NOW))
    return (spark.read.parquet(f"{out}/counts").groupBy("batch_start")
            .agg(F.sum("records").cast("bigint").alias("records")))


def console_preview(spark: SparkSession, base: str, num_rows: int = 20) -> DataFrame:
    """Print the first tokens of every micro-batch of the text stream to the
    console while it runs; return the token table that was previewed."""
    out = new_run_dir(spark, "console-preview")
    tokens = t.line_tokens(_text_lines(spark, base))
    run_available(ts.console_stream(tokens, f"{out}/_checkpoint", AVAILABLE_NOW, num_rows))
    return t.line_tokens(t.select_sources(read_table(spark, base, TEXT_LINES)))
