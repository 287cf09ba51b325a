"""Importance resampling against a plain version on one machine."""

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

from sitepulse.llm import importance


def plain(docs, target, percent, least, longest=1):
    def features(text):
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    bucket = lambda f: zlib.crc32(f.encode()) % 10000
    s, t = (Counter(bucket(f) for text in texts for f in features(text)) for texts in ([d for _, d in docs], target))
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000))))
    rows = []
    for i, text in docs:
        some = features(text)
        weight = sum(gain(bucket(f)) for f in some) // len(some) if some else 0
        h = int(sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(some), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    able = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[3], -1 << 63 if r[0] is None else r[0]))
    ranks = {}
    for rank, r in enumerate(able[:len(able) * percent // 100], 1):
        ranks.setdefault(r, []).append(rank)
    return sorted(((*r, ranks[r].pop(0) if ranks.get(r) else None) for r in rows), key=str)


def test_draw_matches_a_plain_version(spark, docs, texts):
    target = spark.createDataFrame([("the river",), (None,), ("",), ("Fox é 你好 fox",)], "text string")
    plain_target = [r.text for r in target.collect()]
    rng = random.Random(5)
    many = [(i, " ".join(rng.choice("river fox dog hare é tail of 12 the".split()) for _ in range(rng.randrange(12))))
            for i in range(700)]
    for percent, least, longest in ((50, 1, 1), (10, 4, 2), (100, 0, 1), (1, 10_000, 1)):
        for rows in (many + many[:90], [(i, t) for i, t, _ in texts]):
            df = spark.createDataFrame([(i, t, -7) for i, t in rows], "doc_id long, text string, rank int")
            got = importance.drawn(importance.with_scores(df, target, longest=longest), percent, least)
            assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
            assert sorted(map(tuple, got.collect()), key=str) == plain(rows, plain_target, percent, least, longest)


def test_no_documents_and_no_target(spark, no_docs, docs):
    assert importance.drawn(importance.with_scores(no_docs, docs)).count() == 0
    assert importance.drawn(importance.with_scores(docs, no_docs)).count() == docs.count()


def test_kth_key_without_sorting(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(9), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "a long, b long").cache()
    for k in (1, 2, 1499, 3000):
        assert importance.kth_key(df, ["a", "b"], k) == sorted(rows)[k - 1]
    assert importance.kth_key(df, ["a", "b"], 0) is None and importance.kth_key(df, ["a", "b"], 3001) is None
