"""Whether the message bus delivered every record: offsets, and the traffic of each hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitepulse.operators.events import RECORD_KEY, VALID, distinct_records

#: What a record is to the traffic watch, by type_id; all others are unusable.
KINDS = ["visit", "register", "active", "select"]
UNUSABLE = "unusable"

def delivery_audit(messages: DataFrame) -> DataFrame:
    """Per topic and partition: offset range, distinct records, missing and repeated ones.

    Distinct offsets are counted in bitmaps of 32,768 offsets each.  Tasks fill
    their own and Spark merges them, so a partition of the bus with most of the
    records costs one bit for each offset in the shuffle and no large group.
    """
    key = ["topic", "kafka_partition"]
    offset = F.col("kafka_offset")
    parts = (messages.groupBy(*key, F.bitmap_bucket_number(offset).alias("_bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(offset)).alias("seen"),
                  F.count("*").alias("rows"), F.min(offset).alias("first"), F.max(offset).alias("last")))
    total = parts.groupBy(*key).agg(
        F.min("first").alias("first_offset"), F.max("last").alias("last_offset"),
        F.sum(F.bitmap_count("seen")).alias("records"), F.sum("rows").alias("_rows"))
    return total.select(*key, "first_offset", "last_offset", "records",
                        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
                        (F.col("_rows") - F.col("records")).alias("repeated"))


def hourly_traffic(records: DataFrame, messages: DataFrame) -> DataFrame:
    """Records that arrived in each hour, by kind, and how many are usual: ``hour, kind, records, expected``.

    ``records`` are classified records, copies included; ``messages`` all rows
    whose ``kafka_ts`` set the first and the last hour.  ``expected`` is the median of the same hour on
    the seven days before, null on the first day.  Hours without records
    have rows too, so an hour's predecessors are just the rows before it.
    """
    hour = F.floor(F.unix_seconds("kafka_ts") / 3600)
    kind = F.when(F.col("status") == VALID, F.get(F.array(*map(F.lit, KINDS)), "type_id")).otherwise(UNUSABLE)
    counted = (distinct_records(records.select(*RECORD_KEY, hour.alias("hour"), kind.alias("kind")))
               .groupBy("hour", "kind").agg(F.count("*").alias("records")))
    every = (messages.agg(F.min(hour).alias("first"), F.max(hour).alias("last")).where("first is not null")
             .select(F.explode(F.sequence("first", "last")).alias("hour"))
             .select("hour", F.explode(F.array(*map(F.lit, [*KINDS, UNUSABLE]))).alias("kind"), F.lit(0).alias("records")))
    hourly = counted.unionByName(every).groupBy("hour", "kind").agg(F.sum("records").alias("records"))
    week_before = Window.partitionBy("kind", F.pmod("hour", F.lit(24))).orderBy("hour").rowsBetween(-7, -1)
    past = F.col("_past")
    middle = [F.get(past, F.floor((F.size(past) - odd) / 2).cast("int")) for odd in (1, 0)]
    return (hourly.withColumn("_past", F.sort_array(F.collect_list("records").over(week_before)))
            .select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "kind", "records",
                    F.when(F.size(past) > 0, (middle[0] + middle[1]) / 2).alias("expected")))
