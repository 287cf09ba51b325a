"""Publishing to a message topic through Spark's Kafka sink."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_messages(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish ``key, value`` rows (for example from ``encode_events``) as
    UTF-8 messages; a null key makes a keyless message."""
    (messages.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())
