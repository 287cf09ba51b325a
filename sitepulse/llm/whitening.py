"""Whitening of embeddings: uncorrelated components of unit variance.

Entries are rounded to whole steps first, so that sums are exact.  Tasks add up
partial covariance matrices over centred vectors; only the summed matrix, whose
size depends on the dimension alone, reaches the driver.  Its largest
eigenpairs come from contour integration (``feast``), and the vectors are then
projected where they lie.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitepulse.llm.feast import largest_eigenpairs
from sitepulse.llm.frames import SUMMANDS, added_up, fields, map_batches, small_batches, summands
from sitepulse.sources.tables import read_table

COMPONENTS = 32
STEPS, SHIFT = 64, 1_000_000
#: Eigenvalues below this share of the largest are rounding errors of a flat direction.
FLAT = 1e-12


def steps_of(column: pa.ListArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and rounded entries of the usable vectors of one length: no null, all entries finite."""
    fitting = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), size), False).to_numpy(zero_copy_only=False))
    entries = column.take(pa.array(fitting)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    usable = np.isfinite(entries).all(axis=1)
    return fitting[usable], np.floor(STEPS * entries[usable]).astype(np.int64) + SHIFT


@dataclass
class Moments:
    """Number of usable vectors, their length and the sum of each entry."""

    n: int
    sums: np.ndarray

    def centred(self, steps: np.ndarray) -> np.ndarray:
        return steps - self.sums / self.n

    def deviations(self, steps: np.ndarray) -> list[int | None]:
        """The sum over entries of (n * x - sum)^2 for each vector; null beyond the range of a long."""
        apart = self.n * steps - self.sums
        if float(np.abs(apart).max(initial=0)) ** 2 * len(self.sums) < 2 ** 62:
            return (apart ** 2).sum(axis=1).tolist()
        exact = [sum(v * v for v in row) for row in apart.tolist()]
        return [v if v < 2 ** 63 else None for v in exact]


def moments(vectors: DataFrame) -> Moments | None:
    """Sums over the usable vectors of the most frequent length (the longer one among equals)."""
    schema = fields("size int, n long, sums array<long>")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = defaultdict(int), {}
        for batch in small_batches(batches):
            column = batch.column(1)
            for size in pc.unique(pc.list_value_length(column)).to_pylist():
                if size:
                    steps = steps_of(column, size)[1]
                    counts[size] += len(steps)
                    sums[size] = sums.get(size, 0) + steps.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(
            (counts.keys(), counts.values(), sums.values()), arrow)], schema=arrow)

    parts = map_batches(vectors, run, schema).where("n > 0")
    sizes = parts.groupBy("size").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    if sizes is None:
        return None
    entries = parts.where(F.col("size") == sizes["size"]).select(F.posexplode("sums").alias("at", "sum"))
    return Moments(sizes["n"], np.array([r["sum"] for r in entries.groupBy("at").agg(F.sum("sum").alias("sum"))
                                        .orderBy("at").collect()], np.int64))


def covariance(vectors: DataFrame, of: Moments, values: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Covariance of what ``values`` makes of the centred vectors, ``width`` values each."""
    spark, size = vectors.sparkSession, len(of.sums)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in small_batches(batches):
            made = values(of.centred(steps_of(batch.column(1), size)[1]))
            total += made.T @ made
        yield summands(total)

    # As many partial matrices as the cluster has tasks at a time, however many files there are.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    out = np.array(added_up(map_batches(vectors.coalesce(tasks), multiply, fields(SUMMANDS)), width)).reshape(width, width)
    return (out + out.T) / 2 / of.n


def whitened(df: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The whitened components of every usable vector, one row each.

    Vectors that are null, empty, hold a null or non-finite entry or have
    another length than most are left out.  ``component`` counts from 1 by
    falling variance; directions without variance have no rows, so equal or
    single vectors give none.  ``n`` is the number of vectors, ``deviation``
    the exact squared distance from their mean times n squared, ``explained``
    the component's share of all variance, and ``identity_error`` the largest
    difference between the components' covariance and the identity.  Entries
    count in steps of 1/64.  Repeated rows count and return as often as they
    occur; other columns are ignored.
    """
    vectors = df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    schema = StructType([df.schema[id_col], *fields("deviation long, whitened array<double>").fields])
    of = moments(vectors)
    if of is None:
        values, axes, total, error = np.zeros(0), np.zeros((0, 0)), 1.0, 0.0
        of = Moments(0, np.zeros(0, np.int64))
    else:
        spread = covariance(vectors, of, lambda centred: centred, len(of.sums))
        values, axes = largest_eigenpairs(spread, min(components, len(spread)))
        kept = values > FLAT * max(values[0], 0)
        values, axes, total = values[kept], axes[:, kept] / np.sqrt(values[kept]), np.trace(spread)
        error = float(np.abs(covariance(vectors, of, lambda centred: centred @ axes, len(values))
                             - np.eye(len(values))).max(initial=0))
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            if len(values):
                places, steps = steps_of(batch.column(1), len(of.sums))
                columns = [batch.column(0).take(pa.array(places)), of.deviations(steps), list(of.centred(steps) @ axes)]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, type=f.type)
                                                  for c, f in zip(columns, arrow)], schema=arrow)

    explained = F.array(*[F.lit(float(v / total)) for v in values]) if len(values) else F.array(F.lit(0.0))
    rows = map_batches(vectors, run, schema).select(id_col, "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(id_col, (F.col("at") + 1).alias("component"), F.lit(of.n).cast("long").alias("n"), "deviation",
                       "whitened", explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The first 32 whitened components of every row of ``embeddings``."""
    return whitened(read_table(spark, base, "embeddings"))
