"""Text-line streams: per-batch, SQL and running word counts, word-count
table upkeep, blacklist filtering and agent-body word counts.

A *batch* in the results is the epoch-aligned 5-second interval of arrival
time, as a 5-second trigger forms it on a live stream.  When old input is
replayed, one micro-batch can hold many such intervals, so per-batch counts
are grouped by ``batch_start`` inside each micro-batch and written as deltas
to ``<out>/batch_id=<n>``; a result is the sum of the deltas, which is the
same however the input was cut into micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from sitepulse.functions.dates import batch_start
from sitepulse.functions.text import decode_body, split_tokens
from sitepulse.operators import text as t
from sitepulse.sinks.tables import write_unit

#: Receives the ``word, wordcount`` rows of a micro-batch and its number.
WriteRows = Callable[[DataFrame, int], None]

WORDS_VIEW = "words"
# The per-batch SQL: count the words of the view by 5-second batch.
BATCH_WORDS_SQL = (f"SELECT batch_start, word, count(*) AS total FROM {WORDS_VIEW} "
                   "GROUP BY batch_start, word")


def _start(df_writer, checkpoint: str, trigger: dict) -> StreamingQuery:
    return df_writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def batch_word_counts_stream(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict,
                             time_col: str = "arrived_at") -> StreamingQuery:
    """Per-(batch_start, word) counts of each micro-batch, as deltas."""

    def process(batch: DataFrame, batch_id: int) -> None:
        write_unit(t.batch_word_count(batch, time_col), out_dir, "batch_id", batch_id)

    return _start(lines.writeStream.foreachBatch(process), checkpoint, trigger)


def sql_word_counts_stream(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Each micro-batch's tokens as the view ``words``, counted by one SQL query."""

    def process(batch: DataFrame, batch_id: int) -> None:
        words = t.words(batch)
        words.createOrReplaceTempView(WORDS_VIEW)
        write_unit(batch.sparkSession.sql(BATCH_WORDS_SQL), out_dir, "batch_id", batch_id)

    return _start(lines.writeStream.foreachBatch(process), checkpoint, trigger)


def read_batch_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Sum the per-micro-batch deltas into one row per (batch_start, word)."""
    return (spark.read.parquet(out_dir).groupBy("batch_start", "word")
            .agg(F.sum("total").cast("bigint").alias("total")))


def _log_and_write(rows: DataFrame, out_dir: str, batch_id: int, write: WriteRows | None) -> None:
    write_unit(rows, out_dir, "batch_id", batch_id)
    if write:
        # From the log, so that the counts are not computed a second time.
        logged = rows.sparkSession.read.schema(rows.schema).parquet(f"{out_dir}/batch_id={batch_id}")
        write(logged.select("word", F.col("total").cast("bigint").alias("wordcount")), batch_id)


def running_word_count_stream(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict,
                              write: WriteRows | None = None) -> StreamingQuery:
    """Running count of every word, state kept in the checkpoint.

    A streaming aggregation in update mode: each micro-batch emits the new
    totals of the words it changed, written to ``<out>/batch_id=<n>`` and
    passed to ``write``.  No word expires and no watermark applies.
    """
    counts = (lines.select(F.explode(split_tokens(F.col("value"))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("total")))

    def process(batch: DataFrame, batch_id: int) -> None:
        _log_and_write(batch, out_dir, batch_id, write)

    return _start(counts.writeStream.outputMode("update").foreachBatch(process), checkpoint, trigger)


def read_running_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest running total of every word (from its last update)."""
    updates = spark.read.parquet(out_dir)
    return (updates.groupBy("word").agg(F.max_by("total", "batch_id").cast("bigint").alias("total")))


def word_table_stream(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict,
                      mode: str, write: WriteRows | None = None) -> StreamingQuery:
    """Keep the changes to a word count table after every micro-batch.

    ``mode="append"`` logs the (batch_start, word) counts of the micro-batch;
    ``mode="upsert"`` logs the new running totals of the words the
    micro-batch changed (state kept in the checkpoint).  Each micro-batch
    writes only its own rows, to ``<out>/batch_id=<n>`` in overwrite mode, so
    the cost of a batch does not grow with the table and a replayed batch
    rewrites the same rows.  :func:`read_word_table` applies the log to the
    stored table.

    ``write`` also gets these rows, for example to send them to a database.
    After a failure it can get a micro-batch again, with the same number and rows.
    """
    if mode == "append":
        def process(batch: DataFrame, batch_id: int) -> None:
            _log_and_write(t.batch_word_count(batch), out_dir, batch_id, write)

        return _start(lines.writeStream.foreachBatch(process), checkpoint, trigger)
    if mode == "upsert":
        return running_word_count_stream(lines, out_dir, checkpoint, trigger, write)
    raise ValueError("mode must be 'append' or 'upsert'")


def read_word_table(spark: SparkSession, out_dir: str, stored: DataFrame, mode: str) -> DataFrame:
    """The word count table: ``stored`` with the stream's log applied."""
    try:
        log = spark.read.parquet(out_dir)
    except AnalysisException:
        return stored.select("word", "wordcount")
    if mode == "append":
        # A 5-second batch split over two micro-batches still gives one row.
        return t.append_word_counts(stored, read_batch_counts(spark, out_dir))
    latest = log.groupBy("word").agg(F.max_by("total", "batch_id").alias("total"))
    return t.upsert_word_totals(stored, latest)


def blacklist_filter_stream(lines: DataFrame, blacklist: DataFrame, out_dir: str, checkpoint: str,
                            trigger: dict, sep: str = ",") -> StreamingQuery:
    """Stream-static anti-join of access lines against the blacklist into a
    file sink (exactly-once through the sink's own log)."""
    kept = t.filter_blacklist(lines, blacklist, sep).select("line_id", "value")
    return _start(kept.writeStream.format("parquet").option("path", out_dir), checkpoint, trigger)


def agent_lines(agent_events: DataFrame) -> DataFrame:
    """Agent events as text lines stamped with their arrival time."""
    return agent_events.select(F.col("received_at"), decode_body(F.col("body")).alias("value"))


def record_counts_stream(messages: DataFrame, out_dir: str, checkpoint: str, trigger: dict,
                         time_col: str = "kafka_ts") -> StreamingQuery:
    """Records per 5-second arrival batch, as per-micro-batch deltas."""

    def process(batch: DataFrame, batch_id: int) -> None:
        counts = (batch.groupBy(batch_start(F.col(time_col)).alias("batch_start"))
                  .agg(F.count(F.lit(1)).alias("records")))
        write_unit(counts, out_dir, "batch_id", batch_id)

    return _start(messages.writeStream.foreachBatch(process), checkpoint, trigger)


def console_stream(df: DataFrame, checkpoint: str, trigger: dict, num_rows: int = 20,
                   output_mode: str = "append") -> StreamingQuery:
    """Print the first ``num_rows`` rows of every micro-batch result.

    Each micro-batch is computed whole, but only its first rows reach the
    driver; Spark's own console sink collects all of them there.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        print(f"{'-' * 43}\nBatch: {batch_id}\n{'-' * 43}")
        batch.orderBy(F.monotonically_increasing_id()).show(num_rows, truncate=False)

    return _start(df.writeStream.outputMode(output_mode).foreachBatch(process), checkpoint, trigger)
