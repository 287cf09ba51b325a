"""SimHash groups and spot signatures against brute force."""

import random

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from sitepulse.llm import simhash, spot_groups, spot_signatures
from sitepulse.llm.components import components


def groups(items: list, linked) -> dict:
    """The least item that each reaches."""
    root = {}
    for start in sorted(items):
        if start not in root:
            todo = [start]
            while todo:
                item = todo.pop()
                if item not in root:
                    root[item] = start
                    todo += [other for other in items if other not in root and linked(item, other)]
    return root


def bits(a: int, b: int) -> int:
    return ((a ^ b) & (1 << 64) - 1).bit_count()


def near_prints(seed: int, n: int) -> list[int]:
    """Chains of fingerprints a few bits apart, and unrelated ones."""
    draw = random.Random(seed)
    found = [draw.getrandbits(64) for _ in range(max(1, n // 8))]
    while len(found) < n:
        changed = draw.choice(found)
        for bit in draw.sample(range(64), draw.randint(1, 5)):
            changed ^= 1 << bit
        found.append(changed)
    return sorted(set(found))


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 80), st.integers(0, 5))
def test_trie_join_links_what_is_near(seed, n, most):
    prints = near_prints(seed, n)
    a, b = simhash.trie_links(np.zeros(len(prints), int), np.array(prints, np.uint64), most)
    links = {frozenset(pair) for pair in zip(a.tolist(), b.tolist())}
    assert groups(prints, lambda x, y: frozenset((x, y)) in links) == groups(prints, lambda x, y: bits(x, y) <= most)


def test_buckets_are_divided_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET", 20)
    signed = np.array(near_prints(5, 600), np.uint64).view(np.int64).tolist()
    prints = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    found = {r.node: r.component for r in components(simhash.fingerprint_links(prints, 3)).collect()}
    assert {p: found.get(p, p) for p in signed} == groups(signed, lambda a, b: bits(a, b) <= 3)


def test_a_large_family_is_divided_by_several_ways_to_the_same_bits(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET", 20)
    draw = random.Random(6)
    signed = [draw.getrandbits(26) << 37 for _ in range(30)]  # equal in the 37 lowest bits
    signed = sorted({*signed, *(p ^ 1 << 45 for p in signed)})
    prints = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    found = {r.node: r.component for r in components(simhash.fingerprint_links(prints, 3)).collect()}
    assert {p: found.get(p, p) for p in signed} == groups(signed, lambda a, b: bits(a, b) <= 3)


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(0, 199)] + [(1000, 1001), (5, 5), (0, 1)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 200)}, 1001: 1000}


def test_fingerprint_by_majority():
    text = "One two\tthree  FOUR five one two three"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    wanted = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) & (1 << 64) - 1 == wanted
    assert simhash.fingerprint("A b") & (1 << 64) - 1 == xxhash.xxh64_intdigest("a b", 42)
    assert simhash.fingerprint(" \n") == 0


def test_groups_of_odd_documents(spark, docs, no_docs, texts):
    rows = simhash.near_duplicate_groups(docs).collect()
    prints = [(i, simhash.fingerprint(t or "") & (1 << 64) - 1) for i, t, _ in texts]
    root = groups([p for _, p in prints], lambda a, b: bits(a, b) <= 3)
    least = {}
    for i, p in prints:
        if i is not None:
            least[root[p]] = min(i, least.get(root[p], i))
    key = lambda r: (r[0] or 0, r[1])
    assert sorted(((r.doc_id, r.fingerprint, r.component_id) for r in rows), key=key) == sorted(
        ((i, f"{p:016x}", least.get(root[p])) for i, p in prints), key=key)
    assert simhash.near_duplicate_groups(no_docs).collect() == []
    kept = simhash.without_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and kept.count() == len(set(root.values()))
    assert {r.doc_id for r in kept.collect()} >= {1, 4, 7, 8, None}


def test_spot_signatures_follow_common_words():
    same = spot_signatures.signatures("Now the quick brown fox sat by the old river.")
    assert len(same) == 4
    assert spot_signatures.likeness(same, spot_signatures.signatures("now THE quick, brown fox sat by the old river")) == 1
    assert spot_signatures.parsed(spot_signatures.fingerprint(same)).tolist() == same.tolist()
    assert spot_signatures.likeness(same, same[:1], least=0.5) == 0 < spot_signatures.likeness(same, same[:1])
    assert len(spot_signatures.signatures("")) == 0


def test_documents_are_compared_with_the_next(spark, docs, no_docs, texts):
    rows = spot_signatures.compare_with_next(docs).collect()
    order = sorted(texts, key=lambda d: (d[0] is not None, d[0] or 0), reverse=True)
    found = {(r.doc_id, r.edited_sha256) for r in rows}
    for (i, text, _), (_, following, _) in zip(order, order[1:] + order[:1]):
        text, cut = text or "", len(text or "") // 3
        edited = text[:len(text) - cut] + (following or "")[:cut]
        assert (i, spot_signatures.sha256(edited.encode()).hexdigest()) in found
    assert len(rows) == len(texts)
    assert spot_signatures.compare_with_next(no_docs).collect() == []
    assert len(spot_signatures.compare_with_next(docs.where("doc_id = 7")).collect()) == 1


def edited_texts(seed: int, n: int) -> list[str]:
    """Made-up texts of all lengths, many of them edits of edits of others."""
    draw = random.Random(seed)
    words = ["the", "a", "of", "and", "to"] * 12 + [f"w{i}" for i in range(90)]
    found = [" ".join(draw.choices(words, k=int(2 ** draw.uniform(0, 8)))) for _ in range(n // 6)]
    while len(found) < n:
        changed = draw.choice(found).split()
        for _ in range(draw.randint(0, 1 + len(changed) // 12)):
            changed[draw.randrange(len(changed))] = draw.choice(words)
        found.append(" ".join(changed + draw.choices(words, k=draw.randint(0, 2))))
    return found


def spot_groups_by_pairs(texts: list[str], least: float) -> list[int]:
    """For each text the place of the first one that links lead to, comparing all pairs."""
    sets = [spot_signatures.signatures(t) for t in texts]
    root = groups(list(range(len(texts))), lambda a, b: spot_signatures.likeness(sets[a], sets[b]) >= least)
    return [root[i] for i in range(len(texts))]


@pytest.mark.parametrize("seed, least", [(1, 0.8), (3, 0.5)])
def test_similar_documents_are_those_that_comparing_all_pairs_finds(spark, seed, least):
    texts = edited_texts(seed, 400)
    found = spot_groups.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), least)
    wanted = spot_groups_by_pairs(texts, least)
    assert 20 < len(set(wanted)) < 350
    assert [r.group_id for r in found.orderBy("doc_id").collect()] == wanted


def test_similar_odd_documents(spark, docs, no_docs, texts):
    ordered = sorted(texts, key=lambda d: (d[0] is None, d[0] or 0))
    root = spot_groups_by_pairs([t or "" for _, t, _ in ordered], 0.8)
    rows = spot_groups.similar_documents(docs).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    assert [tuple(r) for r in sorted(rows, key=key)] == [(d[0], ordered[r][0]) for d, r in zip(ordered, root)]
    assert spot_groups.similar_documents(no_docs).collect() == []


def test_fingerprints_come_with_groups_of_all_documents(spark, scratch):
    texts = edited_texts(2, 300)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table.write.parquet(f"{scratch}/documents.parquet")
    rows = spot_groups.document_fingerprints(spark, scratch).orderBy("doc_id").collect()
    assert [r.group_id for r in rows] == spot_groups_by_pairs(texts, 0.8)
    assert [r.fingerprint for r in rows] == [spot_signatures.fingerprint(spot_signatures.signatures(t)) for t in texts]


def test_few_pairs_of_loosely_alike_copies_are_compared_in_full(spark):
    draw = random.Random(4)
    copies = [sorted({i if draw.random() > 0.2 else draw.getrandbits(30) for i in range(60)}) for _ in range(200)]
    sets = spark.createDataFrame(list(enumerate(copies)), "set long, signatures array<int>")
    none = spark.createDataFrame([], "node long, component long")
    pairs = spot_groups._unsettled_pairs(spot_groups._meetings(sets, 0.8), none, sets, 0.8)
    similar = {(a, b) for b in range(200) for a in range(b)
               if len({*copies[a]} & {*copies[b]}) >= 0.8 * len({*copies[a]} | {*copies[b]})}
    found = {tuple(r) for r in pairs.collect()}
    assert similar <= found and len(found) < 1000


def test_leaders_settle_most_pairs_of_a_loosely_alike_family(spark):
    draw = random.Random(7)
    copies = [sorted({i if draw.random() > 0.05 else draw.getrandbits(30) for i in range(60)}) for _ in range(200)]
    sets = spark.createDataFrame(list(enumerate(copies)), "set long, signatures array<int>")
    joined = spark.createDataFrame([(i, 0) for i in range(1, 40)], "node long, component long")
    meetings = spot_groups._meetings(sets, 0.8).cache()
    pairs = spot_groups._unsettled_pairs(meetings, joined, sets, 0.8).count()
    led = spot_groups._similar(spot_groups._unsettled_pairs(meetings, joined, sets, 0.8, leaders=8), sets, 0.8)
    led = components(joined.toDF("a", "b").union(led))
    left = spot_groups._unsettled_pairs(meetings, led, sets, 0.8).count()
    assert pairs > 2000 and left < pairs / 10, (pairs, left)


def test_few_unwanted_sets_are_taken_for_wanted_ones(spark):
    draw = random.Random(8)
    ids = [draw.getrandbits(64) - (1 << 63) for _ in range(2000)]
    sets = spark.createDataFrame([(i,) for i in ids], "set long")
    found = {r.set for r in spot_groups._likely(sets, spark.createDataFrame([(i,) for i in ids[:50]], "set long")).collect()}
    assert {*ids[:50]} <= found and len(found) < 60
