"""Readers for the service's tables.

Tables live as Parquet under one base folder, one ``<name>.parquet`` file or
folder each.  Batch reads go through ``spark.read.parquet`` so filters and
column selections reach the scan; stream reads replay the same files through
the file source with an explicit schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SITE_MESSAGES = "site_messages"
TEXT_LINES = "text_lines"
AGENT_EVENTS = "agent_events"
ACCESS_LINES = "access_lines"
BLOCKED_NAMES = "blocked_names"
COUNTER_ROWS = "counter_rows"
CELL_MUTATIONS = "cell_mutations"
PROFILE_LINES = "profile_lines"
WORDCOUNT_ROWS = "wordcount_rows"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of one table."""
    return spark.read.parquet(table_path(base, name))


def _stream_glob(path: str) -> str:
    # The file source lists a folder or expands a glob; a glob on the last
    # character makes a single-file table and a folder table look alike.
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(spark: SparkSession, base: str, name: str, schema: StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream read of one table, replaying its files from the earliest."""
    path = table_path(base, name)
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_glob(path))


#: Session setting with the number of tasks to spread a scan over.
SCAN_TASKS = "spark.sitepulse.scanTasks"


def spread_if_undersplit(df: DataFrame, keys: list[str] | None = None,
                         min_partitions: int | None = None) -> DataFrame:
    """Hash the rows over ``min_partitions`` tasks when the scan has fewer.

    For CPU-heavy per-row work (JSON parsing) over a small table stored as a
    few large row groups.  Off unless ``min_partitions`` or the session
    setting ``spark.sitepulse.scanTasks`` names a number, because it shuffles
    the raw rows; the check only plans the scan, it runs no job.  Hashing on ``keys`` (rather than
    round-robin, which sorts rows to stay deterministic on retry) also
    satisfies a later aggregation on the same keys, which then needs no
    shuffle of its own.
    """
    target = min_partitions or int(df.sparkSession.conf.get(SCAN_TASKS, "0"))
    if not target:
        return df
    try:
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) plan the scan remotely.
        return df
    if partitions >= target:
        return df
    return df.repartition(target, *keys) if keys else df.repartition(target)
