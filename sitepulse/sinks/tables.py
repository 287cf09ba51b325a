"""Table writes that survive retries.

A job that may run again (a retried task, a replayed micro-batch, a rerun)
writes its output to a folder named after the unit of work, in overwrite
mode, so a second attempt replaces the first instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


def write_unit(df: DataFrame, folder: str, unit: str, value) -> None:
    """Write ``df`` as Parquet to ``folder/unit=value``, replacing an earlier attempt.

    ``folder`` is a job's own output folder; the unit folder holds only what
    an earlier attempt of the same unit wrote.
    """
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{unit}={value}")


def save_bucketed(df: DataFrame, table: str, keys: list[str], buckets: int, path: str) -> None:
    """Save ``df`` as an external table bucketed and sorted by ``keys``.

    A later aggregation or join on exactly ``keys`` reads each bucket in one
    task and needs no shuffle, so repeated jobs over a large table pay for
    the clustering once, at write time.
    """
    (df.write.mode("errorifexists").bucketBy(buckets, *keys).sortBy(*keys)
     .option("path", path).saveAsTable(table))


def completed_writes(spark: SparkSession, folder: str) -> Iterator[str]:
    """Names of the subfolders of ``folder`` that hold a completed Spark write, the last ones first.

    Numbers behind a ``=`` count by value: ``batch_id=10`` comes before ``batch_id=9``.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []

    def order(name: str) -> tuple[int, str]:
        value = name.rpartition("=")[2]
        return (int(value) if value.isdecimal() else -1, name)

    for name in sorted(names, key=order, reverse=True):
        if fs.exists(hadoop.Path(f"{folder}/{name}/_SUCCESS")):
            yield name


def last_unit(spark: SparkSession, folder: str) -> int | None:
    """The highest number for which :func:`write_unit` has completed a folder."""
    name = next(completed_writes(spark, folder), None)
    return None if name is None else int(name.rpartition("=")[2])


def write_new(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write to a folder that must not hold data yet; existing data is never replaced."""
    df.write.mode("errorifexists").format(fmt).save(path)
