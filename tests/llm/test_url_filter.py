"""URL verdicts against a plain reading of the rules.  Addresses are made up for the tests."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sitepulse.llm import digest_array, url_filter

URLS = [
    "http://a.example.com/en/1", "https://www.EXAMPLE.com/en/", "http://x.www.example.com/en/a/b?c#d", "http://example.com",
    "http://example.com/en", "https://b.net/es/", "https://b.net/es", "https://b.net/de/?/es/", "ftp://notexample.com/en/7",
    "http://net/fr/é", "no scheme com/", "", None, "://com/", "http://?x", "http://com/", "http://xcom/", "https://a.org/cheap-PILLS",
    "http://pills.com/", "http://ÄB.net/x", "http://..com//", "http://a://b.com/", "http://" + "a." * 3000 + "com/" + "x" * 9000,
]


def plain(url, rules=url_filter.RULES, words=url_filter.WORDS):
    host = path = ""
    if url and "://" in url:
        rest = url[url.index("://") + 3:]
        end = min([rest.index(c) for c in "/?#" if c in rest] or [len(rest)])
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:]
        path = path[:min([path.index(c) for c in "?#" if c in path] or [len(path)])]
    best = None
    for rule in rules:
        cut = rule.index("/")
        if (host == rule[:cut] or host.endswith("." + rule[:cut])) and path.startswith(rule[cut:]):
            if best is None or (len(rule), cut) > (len(best), best.index("/")):
                best = rule
    listed = any(w in words for w in url_filter.words_of(host + path))
    return host, path, best, rules[best] if best else "block" if listed else "allow"


def test_verdicts_match_a_plain_search(spark):
    rows = [(i, url, "kept", 7) for i, url in enumerate([*URLS, *URLS[:3]])]
    df = spark.createDataFrame(rows, "page_id long, url string, rule string, word int")
    got = url_filter.with_url_verdicts(df)
    assert got.columns == ["page_id", "url", "word", "host", "path", "rule", "verdict"]
    assert sorted(map(tuple, got.collect())) == [(i, url, 7, *plain(url)) for i, url, _, _ in rows]
    assert url_filter.with_url_verdicts(df.where("false")).count() == 0


def test_no_rules_and_rules_of_one_length(spark):
    df = spark.createDataFrame([(u,) for u in URLS], "url string")
    rules = {"a.com/en/": "block", "com/a/en/": "allow", "b.a.com/": "allow"}
    got = {r.url: r.rule for r in url_filter.with_url_verdicts(df, {}, ()).collect()}
    assert set(got.values()) == {None}
    tie = spark.createDataFrame([("http://b.a.com/en/",), ("http://a.com/a/en/",)], "url string")
    assert [tuple(r)[1:] for r in url_filter.with_url_verdicts(tie, rules, ()).collect()] == [
        plain("http://b.a.com/en/", rules, ()), plain("http://a.com/a/en/", rules, ())]


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.text(max_size=4), st.integers(0, 255), max_size=30), st.lists(st.text(max_size=4)))
def test_strings_that_share_a_digest_are_told_apart(tmp_path_factory, values, others):
    few = lambda strings, n: np.fromiter((len(s) for s in strings), np.uint64, n)
    path = tmp_path_factory.mktemp("array") / "values"
    probes = [*values, *others]
    for digest in (few, digest_array.digests):
        path.write_bytes(digest_array.encoded(values, digest))
        assert digest_array.DigestArray(str(path), digest).find(probes) == values
