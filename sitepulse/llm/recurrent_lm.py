"""Log-likelihood of documents under a gated recurrent language model.

The model reads a document word by word and keeps its state to the end.  Its
output is factored: a softmax over classes, then one over the words of the
class.  The most frequent words have closed classes of their own, whose inner
softmax depends on the state; every other word belongs to the open class of
its ending, inside which corpus counts decide.  Word counts and weights both come
from all training documents; the weights are fitted with truncated
backpropagation in parallel tasks and averaged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from copy import deepcopy
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from sitepulse.llm.frames import (SUMMANDS, added_up, documents, fields, map_batches, small_batches, summands, texts_of,
                                   written)

#: Every tenth document (by the CRC-32 of its id) is held out of counts and fit.
HELD_OUT = 10
#: Shares of the training documents after which the tasks' weights are averaged.
ROUNDS = 2
#: Frequent words whose counts every task has; the rest are joined.
FREQUENT = 100_000
CLOSED, INNER, OPEN = 24, 40, 40
HIDDEN, WINDOW, LANES = 16, 32, 256
RATE, STEEPEST = 0.01, 4.0
SMOOTHING = 0.1
#: Stands for the end of a document; no word holds white space.
END = b"\n"
WORDS_AT_ONCE = 1_000_000
TEXTS_AT_ONCE = 2_048
#: Texts of more characters wait for others like them, until they have this many together.
LONG, LONG_AT_ONCE = 8_000, 10_000_000


def words_of(text: str) -> list[bytes]:
    words = text.encode("utf-8").lower().split()
    words.append(END)
    return words


def held_out(id_col: str = "doc_id"):
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % HELD_OUT == 0, F.lit(False))


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n`` over all texts, document ends included."""
    out = fields("word binary, n long")
    schema = to_arrow_schema(out)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def table() -> pa.RecordBatch:
            columns = list(counts.keys()), list(counts.values())
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for batch in batches:
            for text in texts_of(batch, "text"):
                counts.update(words_of(text))
            if len(counts) > WORDS_AT_ONCE:
                yield table()
                counts.clear()
        if counts:
            yield table()

    return map_batches(texts, count, out).groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary:
    """Classes of words, with the counts of the frequent ones."""

    def __init__(self, frequent: list[tuple[bytes, int]], endings: list[tuple[bytes, int, int]]):
        """``frequent``: words and counts, the most frequent first; ``endings``: last two bytes, tokens, words."""
        self.tokens, self.distinct = sum(e[1] for e in endings), sum(e[2] for e in endings)
        count = dict(frequent)
        listed = [END] + [word for word, _ in frequent[:CLOSED * INNER] if word != END]
        closed = {word: i for i, word in enumerate(listed[:CLOSED * INNER])}
        left = {ending: [n, v] for ending, n, v in endings}
        for word in closed.keys() & count.keys():
            left[word[-2:]][0] -= count[word]
            left[word[-2:]][1] -= 1
        common = sorted(left, key=lambda e: (-left[e][0], e))[:OPEN - 1]
        self.ending = {ending: i for i, ending in enumerate(common)}
        mass = np.zeros((OPEN, 2))
        for ending, counts in left.items():
            mass[self.ending.get(ending, OPEN - 1)] += counts
        self.open_mass = mass[:, 0]
        self.norm = np.log10(self.tokens + SMOOTHING * (self.distinct + 1))
        inner = np.zeros(CLOSED * INNER)
        inner[:len(closed)] = [count.get(word, 0) + SMOOTHING for word in closed]
        self.closed_mass = inner.reshape(CLOSED, INNER)
        #: A number for each frequent word; the arrays below have the word's data at that place, and at the last
        #: place what holds for all other words.
        self.number = {word: i for i, word in enumerate(count)}
        self.log_count = np.array([*(np.log10(n + SMOOTHING) for n in count.values()), 0.0])
        self.unit = np.array([*(closed.get(w, self.open_unit(w)) for w in count), 0], np.int16)
        #: What a word adds to the score of its unit: its share of an open class, nothing in a closed one.
        share = np.log10(mass[:, 0] + SMOOTHING * (mass[:, 1] + 1))
        self.in_unit = np.concatenate([np.zeros(CLOSED * INNER), -share])

    def open_unit(self, word: bytes) -> int:
        """The unit of a word without one of its own: its open class."""
        return 0 if word == END else CLOSED * INNER + self.ending.get(word[-2:], OPEN - 1)

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers (the last place for words that are not frequent) and units of the words, and where the others lie."""
        other = len(self.number)
        numbers = np.fromiter(map(self.number.get, words, repeat(other)), np.int32, len(words))
        units, others = self.unit[numbers], np.flatnonzero(numbers == other)
        units[others] = [self.open_unit(words[i]) for i in others.tolist()]
        return numbers, units, others


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class RecurrentModel:
    """A gated recurrent unit over word units with a class-factored softmax."""

    def __init__(self, vocabulary: Vocabulary, seed: int = 7):
        self.updates, self.moments = 0, {}
        random, h = np.random.default_rng(seed), HIDDEN
        draw = lambda *shape: (random.standard_normal(shape) * 0.1).astype(np.float32)
        inner = vocabulary.closed_mass
        outer = np.concatenate([inner.sum(axis=1), vocabulary.open_mass]) + SMOOTHING
        self.weights = {
            "read": draw(CLOSED * INNER + OPEN, 3 * h), "carry": draw(h, 3 * h),
            "outer": draw(h, CLOSED + OPEN), "outer_bias": np.log(outer / outer.sum()).astype(np.float32),
            "inner": draw(CLOSED, h, INNER),
            # Places without a word keep a chance too small to matter.
            "inner_bias": np.log(np.maximum(inner, 1e-9) / np.maximum(inner.sum(axis=1, keepdims=True), 1e-9)).astype(np.float32),
        }

    def step(self, state: np.ndarray, units: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The state after reading one unit in each lane, and what backpropagation needs."""
        h = HIDDEN
        read, carried = self.weights["read"][units], state @ self.weights["carry"]
        gates = _sigmoid(read[:, :2 * h] + carried[:, :2 * h])
        keep, reset = gates[:, :h], gates[:, h:]
        new = np.tanh(read[:, 2 * h:] + reset * carried[:, 2 * h:])
        return new + keep * (state - new), (state, units, keep, reset, new, carried[:, 2 * h:])

    def log_likelihood(self, states: np.ndarray, units: np.ndarray, slopes: dict | None = None):
        """Natural log-probability of each unit after its state; with ``slopes``, also the slope by state.

        For an open class it is that of the class alone.
        """
        w, rows = self.weights, np.arange(len(units))
        cls = np.where(units < CLOSED * INNER, units // INNER, units - CLOSED * INNER + CLOSED)
        outer = states @ w["outer"]
        outer += w["outer_bias"]
        chance = np.exp(outer)  # in range, as states are within 1 and the weights within STEEPEST
        total = chance.sum(axis=1)
        found = outer[rows, cls] - np.log(total)
        if slopes is not None:
            error = chance
            error /= total[:, None]
            error[rows, cls] -= 1
            slopes["outer"], slopes["outer_bias"] = states.T @ error, error.sum(axis=0)
            by_state = error @ w["outer"].T
            slopes["inner"], slopes["inner_bias"] = np.zeros_like(w["inner"]), np.zeros_like(w["inner_bias"])
        order = np.argsort(cls.astype(np.int8), kind="stable")
        ends = np.searchsorted(cls[order], np.arange(CLOSED + 1))
        for c in range(CLOSED):
            own = order[ends[c]:ends[c + 1]]
            if len(own):
                inner = states[own] @ w["inner"][c]
                inner += w["inner_bias"][c]
                chance = np.exp(inner)
                total, word = chance.sum(axis=1), units[own] % INNER
                found[own] += inner[np.arange(len(own)), word] - np.log(total)
                if slopes is not None:
                    error = chance
                    error /= total[:, None]
                    error[np.arange(len(own)), word] -= 1
                    slopes["inner"][c], slopes["inner_bias"][c] = states[own].T @ error, error.sum(axis=0)
                    by_state[own] += error @ w["inner"][c].T
        return found if slopes is None else (found, by_state)

    def fit(self, stream: np.ndarray, rate: float = RATE) -> None:
        """Truncated backpropagation over texts laid end to end, read in parallel lanes."""
        stream = np.concatenate([np.zeros(1, np.int16), stream]).astype(np.int64)
        lanes = min(LANES, 1 + len(stream) // (64 * WINDOW))  # few tokens still make some updates
        length = (len(stream) - 1) // lanes
        inputs, targets = (stream[i:i + length * lanes].reshape(lanes, length).T for i in (0, 1))
        state = np.zeros((lanes, HIDDEN), np.float32)
        for begin in range(0, length, WINDOW):
            some, wanted = inputs[begin:begin + WINDOW], targets[begin:begin + WINDOW]
            states, kept = [], []
            for units in some:
                state = state * (units != 0)[:, None]  # zero where a document begins
                state, memory = self.step(state, units)
                states.append(state)
                kept.append(memory)
            slopes: dict[str, np.ndarray] = {}
            _, by_state = self.log_likelihood(np.concatenate(states), wanted.ravel(), slopes)
            self._back(by_state.reshape(len(some), lanes, HIDDEN), kept, slopes)
            self.updates += 1
            n = self.updates
            size = rate / np.sqrt(1 + n / 100) / (1 - 0.9 ** n) * np.sqrt(1 - 0.99 ** n)
            for name, slope in slopes.items():
                slope = np.clip(slope / wanted.size, -0.1, 0.1)
                first, second = self.moments.setdefault(name, [np.zeros_like(slope), np.zeros_like(slope)])
                first += 0.1 * (slope - first)
                second += 0.01 * (slope * slope - second)
                self.weights[name] -= (size * first / (np.sqrt(second) + 1e-6)).astype(np.float32)
            for name in ("outer", "inner"):
                np.clip(self.weights[name], -STEEPEST, STEEPEST, out=self.weights[name])

    def _back(self, by_state: np.ndarray, kept: list[tuple], slopes: dict) -> None:
        h, w = HIDDEN, self.weights
        slopes["carry"], slopes["read"] = np.zeros_like(w["carry"]), np.zeros_like(w["read"])
        after, all_units, all_reads = np.zeros_like(by_state[0]), [], []
        for slope, (state, units, keep, reset, new, carried) in zip(by_state[::-1], kept[::-1]):
            slope = slope + after
            new_in = slope * (1 - keep) * (1 - new * new)
            read = np.concatenate([slope * (state - new) * keep * (1 - keep),
                                   new_in * carried * reset * (1 - reset), new_in], axis=1)
            carry = read.copy()
            carry[:, 2 * h:] *= reset
            slopes["carry"] += state.T @ carry
            after = (slope * keep + carry @ w["carry"].T) * (units != 0)[:, None]
            all_units.append(units)
            all_reads.append(read)
        units = np.concatenate(all_units)
        order = np.argsort(units.astype(np.int16), kind="stable")
        met, starts = np.unique(units[order], return_index=True)
        slopes["read"][met] = np.add.reduceat(np.concatenate(all_reads)[order], starts)

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """The natural log-likelihood of each text's units, state carried from start to end."""
        total = np.zeros(len(texts))
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        for group in (order[i:i + TEXTS_AT_ONCE] for i in range(0, len(order), TEXTS_AT_ONCE)):
            lengths = np.array([len(texts[i]) for i in group])
            state, last = np.zeros((len(group), HIDDEN), np.float32), np.zeros(len(group), np.int64)
            for begin in range(0, int(lengths[0]), WINDOW):
                active = int((lengths > begin).sum())
                units = np.zeros((active, WINDOW), np.int64)
                for lane in range(active):
                    part = texts[group[lane]][begin:begin + WINDOW]
                    units[lane, :len(part)] = part
                state, states = state[:active], np.empty((active, WINDOW, HIDDEN), np.float32)
                inputs = np.concatenate([last[:active, None], units[:, :-1]], axis=1)
                for t in range(WINDOW):
                    state, _ = self.step(state, inputs[:, t])
                    states[:, t] = state
                last = units[:, -1]
                real = np.arange(begin, begin + WINDOW) < lengths[:active, None]
                found = self.log_likelihood(states[real], units[real])
                total[group[:active]] += np.bincount(np.nonzero(real)[0], found, minlength=active)
        return total


def vocabulary_of(counts: DataFrame, n_frequent: int) -> Vocabulary:
    frequent = counts.orderBy(F.desc("n"), "word").limit(n_frequent).toArrow()
    endings = (counts.groupBy(F.expr("substring(word, -2, 2)").alias("ending"))  # at most 65,792 rows
               .agg(F.sum("n").alias("n"), F.count("*").alias("v")).toArrow())
    return Vocabulary(*(list(zip(*(c.to_pylist() for c in table.columns))) for table in (frequent, endings)))


def fit(texts: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> RecurrentModel:
    """Fit the weights on all ``texts`` (``doc_id, text``).

    Each round takes an equal share of the texts.  Its tasks start from the
    same weights and pass over their own texts; the next round starts from the
    mean of their weights, each counted by its number of tokens.
    """
    spark, model = texts.sparkSession, RecurrentModel(vocabulary)
    shapes = {name: weights.shape for name, weights in model.weights.items()}
    turn = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)), F.lit(0))
    for i in range(rounds):
        shared = spark.sparkContext.broadcast((vocabulary, model))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vocabulary, model = shared.value
            model, tokens, words = deepcopy(model), 0, []
            for batch in chain(small_batches(batches), [None]):
                words += [] if batch is None else chain.from_iterable(map(words_of, texts_of(batch, "text")))
                if words and (batch is None or len(words) > WORDS_AT_ONCE):
                    model.fit(vocabulary.look_up(words)[1])
                    tokens, words = tokens + len(words), []
            if tokens:
                yield summands([np.array([tokens]), *(tokens * w.ravel().astype(float) for w in model.weights.values())])

        # Few tasks at a time learn more each than many small ones.
        own = texts.where(turn == i).select("text").coalesce(2 * spark.sparkContext.defaultParallelism)
        total, *sums = added_up(map_batches(own, run, fields(SUMMANDS)), 1 + len(shapes))
        if len(total):
            model.weights = {name: (w / total[0]).reshape(shape).astype(np.float32)
                             for (name, shape), w in zip(shapes.items(), sums)}
    return model


SCORED = ("row long, doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, score double, "
          "rare array<binary>")


def alike_in_length(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows in groups of short or of long texts: the model reads texts side by side."""
    short, long = [], []
    for batch in small_batches(batches, TEXTS_AT_ONCE):
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            (long if len(row[-1] or "") > LONG else short).append(row)
        if len(short) >= TEXTS_AT_ONCE:
            yield short
            short = []
        if sum(len(row[-1]) for row in long) > LONG_AT_ONCE:
            yield long
            long = []
    yield from filter(None, (short, long))


def log_likelihoods(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    n_frequent: int = FREQUENT) -> DataFrame:
    """Score every text with a unigram baseline and with the recurrent model, learned from the others' texts.

    ``base_score`` and ``score`` are log10 probabilities of a text's words and
    its end; ``n_known`` counts the tokens that training documents have, and
    ``train_tokens`` is the number of theirs.  A null or empty text is its end
    alone; rows with a null id take part in training; other columns are left out.
    """
    texts = df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    training = texts.where(~held_out())
    counts = written(word_counts(training), "word-counts")
    vocabulary = vocabulary_of(counts, n_frequent)
    shared = df.sparkSession.sparkContext.broadcast((vocabulary, fit(training, vocabulary)))
    out = fields(SCORED)
    schema = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model = shared.value
        row = TaskContext.get().partitionId() << 40
        for group in alike_in_length(batches):
            ids, held, texts = zip(*group)
            split = [words_of(text or "") for text in texts]
            lengths = np.fromiter(map(len, split), np.int64, len(split))
            starts = np.cumsum(lengths) - lengths
            words = list(chain.from_iterable(split))
            numbers, units, others = vocabulary.look_up(words)
            log_count = vocabulary.log_count[numbers]
            # Counts decide within open classes; for the words of closed ones the model has it all.
            in_unit = vocabulary.in_unit[units] + np.where(units < CLOSED * INNER, 0, log_count)
            rare = np.searchsorted(others, np.append(starts, len(words)))
            score = np.add.reduceat(in_unit, starts) + model.score(np.split(units, starts[1:])) / np.log(10)
            columns = (np.arange(row, row + len(group)), ids, held, lengths, lengths - np.diff(rare),
                       np.add.reduceat(log_count, starts), score)
            row += len(group)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, f.type) for c, f in zip(columns, schema)),
                 pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array([words[i] for i in others.tolist()], pa.binary()),
                                          type=schema.field("rare").type)], schema=schema)

    scored = written(map_batches(texts.select("doc_id", held_out().alias("held_out"), "text"), run, out), "scored")
    # Counts of words beyond the frequent ones; a word that no training document has counts 0.
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
            .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_log_counts"),
                                F.count("n").alias("rare_known")))
    added = F.coalesce("rare_log_counts", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + added - F.col("n_tokens") * float(vocabulary.norm)).alias("base_score"),
        (F.col("score") + added).alias("score"))


def document_log_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """Log-likelihood of every document."""
    return log_likelihoods(documents(spark, base))
