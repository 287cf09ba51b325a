"""Live stream sources.

All of them give a streaming DataFrame with a ``value`` column, the shape
the operators expect.  Kafka records keep their position columns so a
replayed offset is recognised as the same record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_options(bootstrap_servers: str, topics: str, group_prefix: str | None = None,
                  min_partitions: int | None = None, max_offsets_per_trigger: int | None = None,
                  starting_offsets: str = "earliest") -> dict[str, str]:
    """Options of Spark's Kafka source for comma-separated ``topics``."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topics,
            "startingOffsets": starting_offsets}
    if group_prefix:
        opts["groupIdPrefix"] = group_prefix
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def read_kafka(spark: SparkSession, bootstrap_servers: str, topics: str, **kw) -> DataFrame:
    """Site messages from Kafka: ``topic, kafka_partition, kafka_offset,
    msg_key, value, kafka_ts`` (needs the Kafka connector on the classpath)."""
    raw = spark.readStream.format("kafka").options(**kafka_options(bootstrap_servers, topics, **kw)).load()
    return raw.select(
        "topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("kafka_ts"))


def read_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from a TCP socket, stamped with arrival time.

    For demonstrations only: a socket cannot replay, so a restart loses data.
    """
    lines = spark.readStream.format("socket").option("host", host).option("port", port).load()
    return lines.select(F.current_timestamp().alias("arrived_at"), "value")


def read_text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the files that appear in ``folder`` (existing files included),
    with the file name and the time the micro-batch read them."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select(
        F.col("_metadata.file_path").alias("file_name"), F.current_timestamp().alias("arrived_at"), "value")
