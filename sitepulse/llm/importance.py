"""Importance resampling: documents drawn towards a target distribution.

Words are hashed into buckets.  A bucket gains as much as it is more frequent
in the target texts than in the corpus; a document weighs the mean gain of its
words.  Noise that depends on the document's id alone is added to the weights,
so taking the highest scores draws documents without replacement, with chances
in proportion to their importance.

The draw is a distributed quickselect: a few random rows serve as pivots, one
pass counts exactly how many rows lie before each of them, and only the rows
between two neighbouring pivots remain.  All scores together are never sorted,
only those of the winners.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from sitepulse.llm.frames import documents, fields, map_batches, small_batches, written
from sitepulse.sources.tables import read_table

BUCKETS = 10_000
#: Letters and digits after lower-casing, and all bytes of characters beyond ASCII, make words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))
#: Words whose buckets a worker remembers.
REMEMBERED = 500_000
PIVOTS = 31
SEED = 2024


def features(text: bytes | None, longest: int = 1) -> list[bytes]:
    """All runs of one to ``longest`` successive words of a UTF-8 text, repeats included."""
    words = (text or b"").translate(WORD_BYTES).split()
    runs = [[b" ".join(run) for run in zip(*(words[i:] for i in range(n)))] for n in range(2, longest + 1)]
    return [*words, *(run for some in runs for run in some)]


def bucket_counts(df: DataFrame, text_col: str = "text", longest: int = 1) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    schema = fields("bucket int, n long")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in small_batches(batches):
            seen: Counter[bytes] = Counter()
            for text in batch.column(0).to_pylist():
                seen.update(features(text, longest))
            buckets = np.fromiter((crc32(f) % BUCKETS for f in seen), np.int64, len(seen))
            np.add.at(counts, buckets, np.fromiter(seen.values(), np.int64, len(seen)))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used])], schema=arrow)

    total = np.zeros(BUCKETS, np.int64)
    parts = map_batches(df.select(F.col(text_col).cast("binary")), run, schema)
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():  # at most one row for each bucket
        total[bucket] = n
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> list[int]:
    """1000 times the log-ratio of each bucket's smoothed share in the target and in the corpus, rounded down."""
    of_corpus, of_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return [floor(1000 * log((t + 1) * of_corpus / ((s + 1) * of_target)))
            for s, t in zip(corpus.tolist(), target.tolist())]


class Gains(dict):
    """The gain of each feature, looked up by its bucket when first met."""

    def __init__(self, of_buckets: list[int]):
        super().__init__()
        self.of_buckets = of_buckets

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        gain = self[feature] = self.of_buckets[crc32(feature) % BUCKETS]
        return gain


def noise(key: int | None, seed: int = SEED) -> int:
    """1000 times a Gumbel variate that depends on ``seed`` and ``key`` only, rounded down."""
    h = int(sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
    return floor(-1000 * log(-log((h + 0.5) / 4294967296)))


def with_scores(df: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                target_col: str = "text", longest: int = 1, seed: int = SEED) -> DataFrame:
    """``id_col`` with ``n_features``, ``weight`` and ``score`` of every document."""
    of_buckets = gains(bucket_counts(df, text_col, longest), bucket_counts(target, target_col, longest))
    schema = fields("id long, n_features long, weight long, score long")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Gains(of_buckets)
        for batch in small_batches(batches):
            ids, sizes, weights = batch.column(0).to_pylist(), [], []
            for text in batch.column(1).to_pylist():
                some = features(text, longest)
                sizes.append(len(some))
                weights.append(sum(map(known.__getitem__, some)) // len(some) if some else 0)
            scores = [w + noise(i, seed) for i, w in zip(ids, weights)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (ids, sizes, weights, scores)],
                                             schema=arrow)

    texts = df.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary"))
    return map_batches(texts, run, schema).withColumnRenamed("id", id_col)


def before(key: list[Column], other: list[Column]) -> Column:
    """Whether the composite ``key`` comes before ``other``."""
    out = key[-1] < other[-1]
    for a, b in zip(reversed(key[:-1]), reversed(other[:-1])):
        out = (a < b) | ((a == b) & out)
    return out


def kth_key(rows: DataFrame, key: list[str], k: int) -> tuple | None:
    """The ``k``-th smallest composite key, found without sorting.

    No two rows may share a key, and ``rows`` is read several times, so pass
    rows that have been written.  Returns None for ``k`` below 1.
    """
    columns = [F.col(c) for c in key]
    low, high = None, None  # keys on either side of the wanted one, themselves excluded
    skipped = 0  # rows up to and with ``low``
    turn = 0
    while k > 0:
        inside = rows
        if low:
            inside = inside.where(before([F.lit(v) for v in low], columns))
        if high:
            inside = inside.where(before(columns, [F.lit(v) for v in high]))
        pivots = sorted(tuple(r) for r in inside.select(*key).orderBy(F.xxhash64(*key, F.lit(turn))).limit(PIVOTS).collect())
        if not pivots:
            return None
        counts = inside.agg(*[F.count_if(before(columns, [F.lit(v) for v in p])).alias(f"n{i}")
                              for i, p in enumerate(pivots)]).first()
        for pivot, n in zip(pivots, counts):
            if skipped + n + 1 == k:
                return pivot
        smaller = [(p, n) for p, n in zip(pivots, counts) if skipped + n + 1 < k]
        high = pivots[len(smaller)] if len(smaller) < len(pivots) else high
        if smaller:
            low, skipped = smaller[-1][0], skipped + smaller[-1][1] + 1
        turn += 1
    return None


def ranked(rows: DataFrame, key: list[str]) -> DataFrame:
    """``rows`` with their ``rank`` (1, 2, ...) by ``key``, sorted in parts and numbered across them."""
    place = F.monotonically_increasing_id()  # the part's number, then the row's number within its part
    placed = written(rows.orderBy(*key).withColumn("_place", place), "winners")
    part = F.shiftright("_place", 33)
    sizes = sorted(tuple(r) for r in placed.groupBy(part).count().collect())  # one row for each part
    starts = placed.sparkSession.createDataFrame(
        [(p, n) for (p, _), n in zip(sizes, accumulate([n for _, n in sizes], initial=0))], "_part long, _start long")
    in_part = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return (placed.join(starts, part == F.col("_part")).withColumn("rank", F.col("_start") + in_part + 1)
            .drop("_place", "_part", "_start"))


def drawn(scores: DataFrame, percent: int = 10, least: int = 20, id_col: str = "doc_id") -> DataFrame:
    """Add ``rank`` to scored documents: 1, 2, ... for those drawn, null for the rest.

    ``percent`` of the documents with at least ``least`` features are drawn,
    rounded down.  Ties go to the smaller id, null first, and among repeated
    ids to either row.
    """
    rows = written(scores.withColumns({
        "_score": -F.col("score"), "_id": F.coalesce(F.col(id_col), F.lit(-(1 << 63))), "_row": F.monotonically_increasing_id(),
    }), "scores")
    key = ["_score", "_id", "_row"]
    able = rows.where(F.col("n_features") >= least)
    last = kth_key(able, key, able.count() * percent // 100)
    unranked = F.lit(None).cast("long")
    if last is None:
        return rows.drop(*key).withColumn("rank", unranked)
    wins = (F.col("n_features") >= least) & ~before([F.lit(v) for v in last], [F.col(c) for c in key])
    return ranked(rows.where(wins), key).unionByName(rows.where(~wins).withColumn("rank", unranked)).drop(*key)


def resampled_documents(spark: SparkSession, base: str) -> DataFrame:
    """Weight, score and rank of every document when a tenth is drawn towards the ``benchmark`` texts."""
    return drawn(with_scores(documents(spark, base), read_table(spark, base, "benchmark")))
