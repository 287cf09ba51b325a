"""Arrow-batch helpers the text operators share."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitepulse.session import new_run_dir
from sitepulse.sources.tables import read_table

DOCUMENTS = "documents"
#: Texts handled together: their words take far more memory than the texts.
TEXTS_AT_ONCE = 1_024


def documents(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, DOCUMENTS)


def fields(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


@lru_cache(maxsize=4)
def _ship_package(application: str) -> None:
    """Send this package to the workers, which may not have it installed."""
    package = Path(__file__).resolve().parents[1]
    archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='sitepulse-')}/sitepulse", "zip", package.parent, package.name)
    SparkSession.active().sparkContext.addPyFile(archive)


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: StructType) -> DataFrame:
    """``mapInArrow`` with functions of this package."""
    _ship_package(df.sparkSession.sparkContext.applicationId)
    return df.mapInArrow(run, schema)


#: Numbered rows of a matrix, or pieces of a long vector, of which many tasks each hold a summand.
SUMMANDS = "row int, sums array<double>"
VECTORS = pa.list_(pa.float64())


def summands(rows: Iterable[np.ndarray]) -> pa.RecordBatch:
    """A task's own part of the sums, for :func:`added_up`."""
    rows = list(rows)
    return pa.RecordBatch.from_arrays([pa.array(range(len(rows)), pa.int32()), pa.array(rows, VECTORS)], ["row", "sums"])


def added_up(parts: DataFrame, n: int) -> list[np.ndarray]:
    """The sums over all tasks of the ``n`` rows in ``parts``; the driver gets one vector for each."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, sums in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[row] = total.get(row, 0) + sums.values.to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int32()), pa.array(total.values(), VECTORS)],
                                         ["row", "sums"])

    found = {row: np.array(sums) for row, sums in map_batches(parts.repartition("row"), add, fields(SUMMANDS)).collect()}
    return [found.get(i, np.zeros(0)) for i in range(n)]


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = TEXTS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        yield from (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """The texts of a batch, with the empty text for null."""
    return [text or "" for text in batch.column(batch.schema.get_field_index(column)).to_pylist()]


def with_columns(df: DataFrame, text_col: str, added: str,
                 compute: Callable[[list[str]], Iterable]) -> DataFrame:
    """Append the columns that ``compute`` derives from the texts of each batch.

    ``added`` is their DDL; ``compute`` returns one list or array for each.
    All other columns pass through unchanged, and a column of ``df`` that has
    the name of an added one is replaced.
    """
    new = fields(added)
    names = {name.lower() for name in new.names}
    kept = [f for f in df.schema.fields if f.name.lower() not in names]
    read = kept if text_col in [f.name for f in kept] else [*kept, df.schema[text_col]]
    schema = StructType(kept + new.fields)
    arrow = to_arrow_schema(schema)
    width = len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            columns = [batch.column(i).cast(arrow.field(i).type) for i in range(width)]
            values = compute(texts_of(batch, text_col))
            columns += [pa.array(v, type=arrow.field(width + i).type) for i, v in enumerate(values)]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return map_batches(df.select(*[df[f.name] for f in read]), run, schema)


def kept_of(docs: DataFrame, keep: Callable[[DataFrame], DataFrame],
            known: tuple[str, ...] = ("doc_id", "text", "lang", "source", "n_chars")) -> DataFrame:
    """The rows of ``docs`` that ``keep`` leaves, as they were.

    ``keep`` may add columns: those of ``docs`` that are not ``known`` have
    other names meanwhile, so that none is mistaken for an added one.
    """
    aside = {name: name if name in known else f"_own{i}" for i, name in enumerate(docs.columns)}
    left = keep(docs.withColumnsRenamed(aside))
    return left.select(*[F.col(own).alias(name) for name, own in aside.items()])


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the session's checkpoint folder and read it back.

    Later steps then start from files every executor can reach, so neither a
    lost executor nor a second use computes the rows again.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
