"""Packing documents into training sequences of a fixed length.

A document's whole windows are sequences of their own; what is left of it is
shorter than a window.  For the left-over pieces of some ten thousand documents
at a time, combinations of two or three lengths that fill a window exactly are
listed, and non-negative least squares finds how often to use each so that
together they match the histogram of lengths.  Pieces that the rounded counts
leave out are laid end to end and cut at the windows' edges; what is left of
them goes to sequences whose lengths are powers of two, so none needs padding.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from sitepulse.llm.frames import documents, fields, map_batches, texts_of, written
from sitepulse.llm.word_ids import tokenizer_file, word_ids

WINDOW = 2048
#: Pieces packed together.
PIECES = 16_384
#: Combinations of three take two of their lengths from so many of the most frequent.
FREQUENT = 64
STEPS = 200

PACKED = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part int, "
          "sequence_id long, offset long")


def combinations(histogram: np.ndarray) -> np.ndarray:
    """Rows of two or three lengths (0 for none) that occur and add up to the histogram's size."""
    window = len(histogram)
    lengths = np.flatnonzero(histogram)
    pairs = [(0, a, window - a) for a in lengths.tolist() if 2 * a <= window and histogram[window - a]]
    often = lengths[np.argsort(-histogram[lengths], kind="stable")][:FREQUENT].tolist()
    triples = {tuple(sorted((a, b, c))) for a in often for b in often
               if a <= b and (c := window - a - b) > 0 and histogram[c]}
    return np.array(pairs + sorted(triples), np.int64).reshape(-1, 3)


def repeat_counts(combos: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """How often to use each combination: the non-negative least-squares fit to the histogram.

    Solved by projected gradient steps with momentum.
    """
    target = histogram.astype(float)
    target[0] = 0
    size = len(target)

    def use(x: np.ndarray) -> np.ndarray:
        used = sum(np.bincount(combos[:, k], x, size) for k in range(3))
        used[0] = 0
        return used

    # No eigenvalue of the normal equations is above the largest column sum times row sum.
    step = 1 / max(3.0 * use(np.ones(len(combos))).max(initial=1), 1)
    x = ahead = np.zeros(len(combos))
    for k in range(STEPS):
        miss = use(ahead) - target
        new = np.maximum(ahead - step * miss[combos].sum(axis=1), 0)
        ahead = new + k / (k + 3) * (new - x)
        x = new
    return x


class Packer:
    """Numbers the sequences of one task from 0 and places pieces in them."""

    def __init__(self, window: int = WINDOW):
        self.window, self.sequences = window, 0

    def whole(self) -> int:
        """The number of a new sequence that one piece fills."""
        self.sequences += 1
        return self.sequences - 1

    def place(self, lengths: list[int]) -> Iterator[tuple[int, int, int, int, int]]:
        """Places for pieces shorter than a window: piece, its part's start and length, sequence, offset.

        Every sequence is full: a window long, or at the end a smaller power of two.
        """
        waiting = defaultdict(list)
        for piece, length in enumerate(lengths):
            waiting[length].append(piece)
        histogram = np.bincount(lengths, minlength=self.window)
        combos = combinations(histogram)
        counts = repeat_counts(combos, histogram)
        for k in np.argsort(-counts, kind="stable").tolist():
            wanted = round(counts[k])
            if not wanted:
                break
            combo = [length for length in combos[k].tolist() if length]
            for _ in range(min(wanted, *(len(waiting[n]) // combo.count(n) for n in combo))):
                sequence, offset = self.whole(), 0
                for length in combo:
                    yield waiting[length].pop(), 0, length, sequence, offset
                    offset += length
        rest = sum(length * len(pieces) for length, pieces in waiting.items())
        sequence = room = offset = 0
        for length in sorted(waiting, reverse=True):
            for piece in waiting[length]:
                start = 0
                while start < length:
                    if offset == room:
                        room = self.window if rest >= self.window else 1 << rest.bit_length() - 1
                        sequence, offset, rest = self.whole(), 0, rest - room
                    part = min(length - start, room - offset)
                    yield piece, start, part, sequence, offset
                    start, offset = start + part, offset + part


def pack(df: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
         window: int = WINDOW) -> DataFrame:
    """Tokenize every text, add ``end_id`` and place all ids in sequences of at most ``window``.

    One row for each piece: ``start`` and ``length`` in its document,
    ``ids_crc32`` (over little-endian unsigned 32-bit ids), ``doc_tokens``, and
    ``sequence_id`` and ``offset`` for its place.  No sequence needs padding: it
    is ``window`` long or, for the last few of some ten thousand documents, a
    smaller power of two.  A null or empty text is its end id;
    repeated rows are packed each; other columns are left out.
    """
    out = fields(PACKED)
    schema = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, packer = word_ids(tokenizer), TaskContext.get().partitionId(), Packer(window)
        end = np.array([end_id], words.dtype).tobytes()
        rows, left = [], []

        def row(doc_id, first, ids, total, start, length, sequence, offset) -> tuple:
            checksum = zlib.crc32(ids[start:start + length].astype("<u4"))
            return doc_id, first + start, length, checksum, total, part, sequence, offset

        def table() -> pa.RecordBatch:
            rows.extend(row(*left[piece], *place) for piece, *place in packer.place([len(x[2]) for x in left]))
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), texts_of(batch, "text")):
                ids = np.frombuffer(words.encode(text) + end, words.dtype)
                rest = len(ids) - len(ids) % window
                rows += [row(doc_id, 0, ids, len(ids), s, window, packer.whole(), 0) for s in range(0, rest, window)]
                if rest < len(ids):
                    left.append((doc_id, rest, ids[rest:].copy(), len(ids)))
                if len(left) >= PIECES:
                    yield table()
                    rows, left = [], []
        if rows or left:
            yield table()

    texts = df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = written(map_batches(texts, run, out), "packed")
    # One number for each task.
    counts = sorted((r.part, r.n) for r in pieces.groupBy("part").agg((F.max("sequence_id") + 1).alias("n")).collect())
    first = list(zip([part for part, _ in counts], accumulate([n for _, n in counts], initial=0)))
    bases = F.broadcast(df.sparkSession.createDataFrame(first, "part int, first_sequence long"))
    return (pieces.join(bases, "part").withColumn("sequence_id", F.col("sequence_id") + F.col("first_sequence"))
            .drop("part", "first_sequence"))


def packed_texts(spark: SparkSession, docs: DataFrame, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Corpus stage: the documents' places in sequences of 2,048 tokens."""
    return pack(docs, tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=1)


def packed_documents(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return packed_texts(spark, documents(spark, base), base, tokenizer_dir)
