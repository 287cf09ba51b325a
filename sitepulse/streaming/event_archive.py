"""The event archive: every valid event once, stored by its own day and type.

Later jobs that need some days or one type read only those folders.  Late
events go to the folder of their own day; searches without a usable timestamp
share one without a day.  The file sink's log makes each micro-batch count
once, so a stopped or failed stream resumes without gaps or repeats.  Read the
archive through :func:`read_archive`, which follows that log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitepulse.operators import events as ev
from sitepulse.streaming.runner import large_state

PARTITIONS = ["day", "type_id"]
STORED = ("topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, event_ms long, user_id string, "
          "article_id string, search_content string, day date, type_id int")


def start_event_archive(spark: SparkSession, messages: DataFrame, out_dir: str, checkpoint: str, trigger: dict,
                        files_per_partition: int = 4, state_partitions: int | None = None) -> StreamingQuery:
    """Start the stream that fills the archive in ``out_dir``.

    Each micro-batch adds up to ``files_per_partition`` files to each day and
    type it has events of; more of them spread a busy day over more tasks.
    Triggers of some minutes keep the files large.  The keys of archived
    records stay in RocksDB, so that copies change nothing however late.
    """
    events = ev.valid_rows(messages, extra=["kafka_ts"]).dropDuplicates(ev.RECORD_KEY).select(*ev.RECORD_KEY, "kafka_ts", *ev.EVENT_COLUMNS)
    share = F.pmod(F.xxhash64(*ev.RECORD_KEY), F.lit(files_per_partition))
    with large_state(spark, state_partitions):
        return (events.repartition(*PARTITIONS, share).writeStream.format("parquet").partitionBy(*PARTITIONS)
                .option("path", out_dir).option("checkpointLocation", checkpoint).trigger(**trigger).start())


def read_archive(spark: SparkSession, out_dir: str) -> DataFrame:
    """The archived events with the time each arrived."""
    return spark.read.schema(STORED).parquet(out_dir)


def archive_report(archive: DataFrame) -> DataFrame:
    """Number of events and first and last arrival in each part of the archive."""
    return archive.groupBy(*PARTITIONS).agg(F.count("*").alias("events"), F.min("kafka_ts").alias("first_arrival"),
                                            F.max("kafka_ts").alias("last_arrival"))
