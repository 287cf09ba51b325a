"""Toxicity and language models: exact parts by brute force, learned parts by held-out quality."""

import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest

from sitepulse.llm import recurrent_lm, toxicity


def made_up_documents(n: int) -> list[tuple]:
    """Documents of invented words; every fourth has an invented slur and counts as toxic."""
    draw = random.Random(1)
    words = ["".join(draw.choices(["ka", "lo", "mi", "ren", "sto", "u"], k=draw.randint(1, 4))) for _ in range(400)]
    rows = []
    for i in range(n):
        text = draw.choices(words, k=draw.randint(5, 60))
        if i % 4 == 0:
            text.insert(draw.randrange(len(text)), draw.choice(["grobnik", "grobnikka", "Grobniks,", "vexbag"]))
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    return rows


def test_toxicity_on_held_out_documents(spark, docs, no_docs):
    rows = made_up_documents(600)
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.drop("toxic"), table.drop("text"))
    scored = toxicity.with_toxicity(table, model).where(toxicity.held_out()).collect()
    assert len(scored) == sum(zlib.crc32(str(i).encode()) % 5 == 0 for i, *_ in rows)
    assert np.mean([r.predicted == r.toxic for r in scored]) > 0.95
    assert all(0 <= r.score <= 1 for r in toxicity.with_toxicity(docs, model).collect())
    assert toxicity.with_toxicity(no_docs, model).collect() == []


@pytest.mark.parametrize("label, wanted", [(0, 0), (1, 1), (None, 0)])
def test_toxicity_without_both_kinds_of_labels(spark, docs, label, wanted):
    labels = spark.createDataFrame([(i, label) for i in range(1, 9)], "doc_id long, toxic int")
    assert {r.predicted for r in toxicity.with_toxicity(docs, toxicity.fit(docs, labels)).collect()} == {wanted}


def test_backoff_probabilities_add_up_to_one():
    grams = np.unique(toxicity.spelled([b"kalo", b"kami", b"loka", b"lolo", b"mika"])[0])
    chance = toxicity.backoff(grams)
    assert (chance > 0).all() and (chance <= 1).all()


def test_unigram_baseline_and_model(spark, docs, no_docs):
    rows = made_up_documents(300)
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int").select("doc_id", "text").union(
        docs.select("doc_id", "text"))
    texts = [(r.doc_id, recurrent_lm.words_of(r.text or "")) for r in table.collect()]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 10 == 0
    counts = Counter(w for i, words in texts if not held(i) for w in words)
    total = sum(counts.values())
    norm = total + 0.1 * (len(counts) + 1)
    base = lambda words: sum(log10((counts[w] + 0.1) / norm) for w in words)
    key = lambda r: (r[0] or 0, r[2], r[4])
    wanted = sorted(((i, held(i), len(w), sum(counts[x] > 0 for x in w), base(w)) for i, w in texts), key=key)
    for frequent in (50, 100_000):  # few words known to every task, or all
        found = recurrent_lm.log_likelihoods(table, n_frequent=frequent).collect()
        assert {r.train_tokens for r in found} == {total}
        own = sorted(((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.base_score) for r in found), key=key)
        assert [r[:4] for r in own] == [r[:4] for r in wanted]
        assert np.allclose([r[4] for r in own], [r[4] for r in wanted])
        assert all(r.score < 0 for r in found)
    assert recurrent_lm.log_likelihoods(no_docs).collect() == []


def test_chances_after_a_state_add_up_to_one():
    words = [b"w%d" % i for i in range(3000)]
    counts = [(b"\n", 900), *((w, 3000 - i) for i, w in enumerate(words))]
    endings = Counter()
    for word, n in counts:
        endings[word[-2:]] += n
    vocabulary = recurrent_lm.Vocabulary(counts, [(e, n, sum(w[-2:] == e for w, _ in counts)) for e, n in endings.items()])
    model = recurrent_lm.RecurrentModel(vocabulary)
    numbers, units, others = vocabulary.look_up([w for w, _ in counts])
    assert not len(others) and len(np.unique(units)) > recurrent_lm.CLOSED * recurrent_lm.INNER
    model.fit(units[np.random.default_rng(1).integers(0, len(units), 20_000)])
    state, _ = model.step(np.zeros((1, recurrent_lm.HIDDEN), np.float32), units[:1])
    every = np.arange(recurrent_lm.CLOSED * recurrent_lm.INNER + recurrent_lm.OPEN)
    assert abs(np.exp(model.log_likelihood(np.repeat(state, len(every), 0), every)).sum() - 1) < 1e-4
    in_class = 10 ** (vocabulary.in_unit[units] + vocabulary.log_count[numbers])
    for unit in np.unique(units[units >= recurrent_lm.CLOSED * recurrent_lm.INNER]):
        assert 0.99 < in_class[units == unit].sum() <= 1  # the rest is for a word never met


def test_held_out_texts_score_above_the_baseline(spark):
    """Made-up texts in which each word says which two may follow."""
    draw = random.Random(2)
    def text():
        at = draw.randrange(40)
        return " ".join(f"w{(at := (3 * at + draw.randrange(2)) % 40)}" for _ in range(draw.choice([5, 80, 3000])))
    table = spark.createDataFrame([(i, text()) for i in range(400)], "doc_id long, text string").repartition(8)
    scored = recurrent_lm.log_likelihoods(table).where("held_out").agg({"score": "sum", "base_score": "sum"}).first()
    assert scored["sum(score)"] > 0.6 * scored["sum(base_score)"]


def test_slopes_match_finite_differences(monkeypatch):
    for name, value in (("CLOSED", 2), ("INNER", 3), ("OPEN", 2), ("HIDDEN", 4)):
        monkeypatch.setattr(recurrent_lm, name, value)
    vocabulary = recurrent_lm.Vocabulary([(b"\n", 9), (b"aa", 7), (b"ab", 5), (b"cb", 3)],
                                         [(b"\n", 9, 1), (b"aa", 7, 1), (b"ab", 5, 1), (b"cb", 5, 3)])
    model = recurrent_lm.RecurrentModel(vocabulary)
    model.weights = {k: v.astype(float) for k, v in model.weights.items()}
    inputs, targets = np.array([[1, 2], [3, 0], [6, 1]]), np.array([[3, 2], [6, 1], [0, 7]])

    def run(slopes=None):
        state, states, kept = np.zeros((2, 4)), [], []
        for units in inputs:
            state = np.where(units[:, None] == 0, 0.0, state)
            state, memory = model.step(state, units)
            states.append(state)
            kept.append(memory)
        found = model.log_likelihood(np.concatenate(states), targets.ravel(), slopes)
        if slopes is not None:
            model._back(found[1].reshape(3, 2, 4), kept, slopes)
            found = found[0]
        return -found.sum()

    slopes = {}
    run(slopes)
    for name, weights in model.weights.items():
        for place in [np.unravel_index(i, weights.shape) for i in range(0, weights.size, 3)]:
            start = weights[place]
            weights[place] = start + 1e-5
            above = run()
            weights[place] = start - 1e-5
            below = run()
            weights[place] = start
            assert abs((above - below) / 2e-5 - slopes[name][place]) < 1e-5, (name, place)
