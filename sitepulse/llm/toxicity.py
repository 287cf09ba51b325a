"""Toxicity scores from class-conditional Kneser-Ney models.

Two models of how words are spelled, one for toxic and one for ordinary
documents, give each word a log-likelihood per character.  Both smooth their
six-byte contexts with the same backoff, counted over all documents, so what
neither has seen speaks for neither.  A text is as toxic as its most telling
word; a logistic curve turns that ratio into a probability.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from sitepulse.llm.frames import documents, fields, kept_of, map_batches, texts_of, with_columns, written
from sitepulse.sources.tables import read_table

#: Labelled documents that the models are fitted on, at most; chosen by the hash of their ids.
SAMPLE = 20_000
#: Every fifth document (by the CRC-32 of its id) is held out of the fit.
HELD_OUT = 5

ORDER = 6
DISCOUNT = 0.75
SPACE = 32
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
MARKS = b".,;:!?\"'()"


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8").translate(LOWER, MARKS).split()


def spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each character of each word and its end: it and the five before it as one number, and the word's.

    The last character is in the lowest byte; what lies before the word is zero.
    """
    raw = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint64)
    space = raw == SPACE
    place = np.arange(len(raw))
    began = np.concatenate([[0], np.maximum.accumulate(np.where(space, place, 0))[:-1]])
    grams = raw.copy()
    for k in range(1, min(ORDER, len(raw))):
        grams[k:] |= np.where(place[k:] - began[k:] >= k, raw[:-k], 0) << np.uint64(8 * k)
    return grams[1:], np.cumsum(space)[:-1] - 1


def _end(grams: np.ndarray, n: int) -> np.ndarray:
    """The last ``n`` characters."""
    return grams & np.uint64((1 << 8 * n) - 1)


def _at(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: np.ndarray | float) -> np.ndarray:
    found = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[found] == wanted, values[found], missing)


def backoff(grams: np.ndarray) -> np.ndarray:
    """For each distinct gram the probability of its last character after one character less.

    Counts how many different characters come before (continuation counts),
    over both classes, and discounts order by order.
    """
    lower = None
    for n in range(1, ORDER):
        longer = np.unique(_end(grams, n + 1))
        own, count = np.unique(_end(longer, n), return_counts=True)
        _, context = np.unique(own >> np.uint64(8), return_inverse=True)
        total, kinds = np.bincount(context, count)[context], np.bincount(context)[context]
        below = 1 / 256 if lower is None else _at(*lower, _end(own, n - 1), 0.0)
        lower = own, np.maximum(count - DISCOUNT, 0) / total + DISCOUNT * kinds / total * below
    return _at(*lower, _end(grams, ORDER - 1), 0.0)


class SpellingRatio:
    """Log-ratio of the toxic to the ordinary model, for seen grams and for new ones by their context."""

    def __init__(self, grams: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray):
        self.grams = grams
        self.contexts, context = np.unique(grams >> np.uint64(8), return_inverse=True)
        shared, seen, new = backoff(grams), [], []
        for count in (toxic, ordinary):
            total, kinds = np.bincount(context, count), np.bincount(context, count > 0)
            rest = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            new.append(rest)
            seen.append(np.maximum(count - DISCOUNT, 0) / np.maximum(total, 1)[context] + rest[context] * shared)
        self.seen, self.new = np.log(seen[0] / seen[1]), np.log(new[0] / new[1])

    def of(self, words: list[bytes]) -> np.ndarray:
        """The mean log-ratio over the characters of each word."""
        grams, word = spelled(words)
        by_context = _at(self.contexts, self.new, grams >> np.uint64(8), 0.0)
        return np.bincount(word, _at(self.grams, self.seen, grams, by_context)) / np.bincount(word)


def strongest(ratio: SpellingRatio, texts: list[str], known: dict[bytes, float]) -> list[float]:
    """The ratio of each text's most telling word, 0 without words.  ``known`` keeps words' ratios."""
    split = list(map(words_of, texts))
    if missing := list(set(chain.from_iterable(split)).difference(known)):
        known.update(zip(missing, ratio.of(missing).tolist()))
    return [max(map(known.__getitem__, words), default=0.0) for words in split]


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a one-variable logistic regression with a light ridge."""
    data, weights = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(data @ weights, -30, 30)))
        slope = data.T @ (p - y) + 0.01 * weights
        bend = (data * (p * (1 - p))[:, None]).T @ data + 0.01 * np.eye(2)
        weights = weights - np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(weights[0]), float(weights[1])


class ToxicityModel:
    def __init__(self, ratio: SpellingRatio | None, slope: float, intercept: float):
        self.ratio, self.slope, self.intercept = ratio, slope, intercept

    def scores(self, texts: list[str], known: dict[bytes, float]) -> list[float]:
        tops = strongest(self.ratio, texts, known) if self.ratio else [0.0] * len(texts)
        return (1 / (1 + np.exp(-np.clip(self.slope * np.array(tops) + self.intercept, -30, 30)))).tolist()


def held_out(id_col: str = "doc_id"):
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % HELD_OUT == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit on the ``labels`` (``doc_id, toxic``) of at most ``sample`` documents that are not held out.

    Counts how many documents have a word, for two halves of the sample; the
    curve is fitted on each half's ratios under the other half's models.
    Without both toxic and ordinary examples every text gets the share of toxic
    labels (0 without labels).  A document labelled twice is toxic if one label
    says so.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).withColumn("half", F.abs(F.xxhash64("doc_id")) % 2)
              .orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(sample))
    texts = written(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                    .select("half", F.col("toxic").cast("long").alias("toxic"), "text"), "toxicity-sample")
    out = fields("gram long, half long, toxic long, n long")
    schema = to_arrow_schema(out)

    def count(batches):
        for batch in batches:
            groups: dict[tuple, list] = {}
            for half, toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts_of(batch, "text")):
                if words := list(set(words_of(text))):
                    groups.setdefault((half, toxic), []).append(spelled(words)[0])
            for (half, toxic), found in groups.items():
                grams, n = np.unique(np.concatenate(found), return_counts=True)
                columns = grams.view(np.int64), np.full(len(n), half), np.full(len(n), toxic), n
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    table = map_batches(texts, count, out).groupBy("gram", "half", "toxic").agg(F.sum("n").alias("n")).toArrow()
    gram, half, toxic, n = (table.column(i).to_numpy() for i in range(4))
    gram = gram.astype(np.uint64)
    share = texts.agg(F.avg("toxic")).first()[0] or 0.0
    if not 0 < share < 1:
        return ToxicityModel(None, 0.0, 30.0 if share else -30.0)

    def model(part: np.ndarray) -> SpellingRatio:
        keys, place = np.unique(gram[part], return_inverse=True)
        counts = [np.bincount(place, n[part] * (toxic[part] == c), minlength=len(keys)) for c in (1, 0)]
        return SpellingRatio(keys, *counts)

    halves = [model(half != h) if (half != h).any() else None for h in (0, 1)]

    def judge(batch: list[str]) -> list[list[float]]:
        return [strongest(h, batch, {}) if h else [0.0] * len(batch) for h in halves]

    tops = with_columns(texts, "text", "by_first double, by_second double", judge).select(
        "toxic", F.when(F.col("half") == 0, F.col("by_first")).otherwise(F.col("by_second")).alias("top")).toArrow()
    return ToxicityModel(model(np.ones(len(n), bool)), *logistic(tops["top"].to_numpy(), tops["toxic"].to_numpy()))


def with_toxicity(df: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on); a null text is scored as the empty one."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    known: dict[bytes, float] = {}

    def judge(texts: list[str]) -> list[list]:
        if len(known) > 1_000_000:
            known.clear()
        scores = shared.value.scores(texts, known)
        return [scores, [int(s >= 0.5) for s in scores]]

    return with_columns(df, text_col, "score double, predicted int", judge)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, by models fitted on the labels that are not held out."""
    docs = documents(spark, base).select("doc_id", "text")
    scored = with_toxicity(docs, fit(docs, read_table(spark, base, "labels"))).drop("text")
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def without_toxic_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Corpus stage: drop the documents predicted to be toxic."""
    model = fit(docs, read_table(spark, base, "labels"))
    return kept_of(docs, lambda rows: with_toxicity(rows, model).where("predicted = 0"))
