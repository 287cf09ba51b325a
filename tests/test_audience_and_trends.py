"""Audience, trends, suggestions and hourly traffic against plain Python versions."""

import datetime as dt
import unicodedata
from collections import Counter, defaultdict
from statistics import median

import pyarrow.parquet as pq
import pytest

from sitepulse.compare import diff_rows
from sitepulse.operators import visits
from sitepulse.plans import site
from tests import brute

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    base = f"{data_root}/{request.param}"
    rows = pq.read_table(f"{base}/site_messages.parquet").to_pylist()
    return base, rows, brute.valid_events(rows)


def audience(pairs):
    """Windows counted one by one from ``day number, user`` pairs."""
    users = defaultdict(set)
    for day, user in pairs:
        users[day].add(user)
    first = {}
    for day, user in sorted(pairs):
        first.setdefault(user, day)
    span = lambda day, n: len(set().union(*(users.get(day - back, set()) for back in range(n))))
    return [(day, len(some), sum(first[u] == day for u in some), span(day, 7), span(day, 30)) for day, some in list(users.items())]


def test_audience_of_the_site(spark, case):
    base, _, events = case
    want = audience([(e["day"].toordinal(), e["user_id"]) for e in events if e["type_id"] == 0])
    got = site.audience_report(spark, base)
    assert got.columns == ["day", "visitors", "new_visitors", "weekly_visitors", "monthly_visitors"]
    assert not diff_rows([(r.day.toordinal(), *r[1:]) for r in got.collect()], want)


def test_audience_at_the_edges_of_its_windows(spark):
    days = {"a": [0, 6, 13, 43], "b": [0, 7, 36, 66], "c": [29, 30, 31], "d": [0] * 50, "": [59]}
    pairs = [(737000 + day, user) for user, some in days.items() for day in some]
    records = spark.createDataFrame([(0, dt.date.fromordinal(day), user) for day, user in pairs] + [(1, dt.date(2020, 1, 1), None)],
                                    "type_id int, day date, user_id string")
    got = visits.audience_from_records(records).collect()
    assert not diff_rows([(r.day.toordinal(), *r[1:]) for r in got], audience(pairs))
    assert visits.audience_from_records(records.where("false")).collect() == []


@pytest.mark.parametrize("n", [1, 10])
def test_trending_topics(spark, case, n):
    base, _, events = case
    counts = defaultdict(Counter)
    for e in events:
        if e["type_id"] in (2, 3) and e["day"]:
            board = "articles" if e["type_id"] == 2 else "searches"
            counts[e["day"], board][e["article_id"] if e["type_id"] == 2 else e["search_content"]] += 1
    want = []
    for (day, board), of_key in list(counts.items()):
        before = counts.get((day - DAY, board), {}) if day > dt.date.min else {}
        rises = [((c - before.get(key, 0)) ** 2 / (c + before.get(key, 0)), key, c, before.get(key, 0))
                 for key, c in of_key.items() if c > before.get(key, 0)]
        best = sorted(rises, key=lambda r: (-r[0], r[1].encode()))[:n]
        want += [(day, board, rank, key, c, b, score) for rank, (score, key, c, b) in enumerate(best, 1)]
    assert not diff_rows(site.trending_topics(spark, base, n).collect(), want)


def suggestions(terms, n, longest):
    counts = Counter()
    for term in terms:
        plain = unicodedata.normalize("NFKC", term).lower()
        counts[" ".join(part for part in "".join(" " if c in "\t\n\v\f\r" else c for c in plain).split(" ") if part)] += 1
    by_prefix = defaultdict(list)
    for term, count in counts.items():
        for i in range(min(len(term), longest)):
            by_prefix[term[:i + 1]].append((-count, term.encode(), term))
    return [(prefix, rank, term, -count) for prefix, found in by_prefix.items()
            for rank, (count, _, term) in enumerate(sorted(found)[:n], 1)]


def test_search_suggestions(spark, case):
    base, _, events = case
    want = suggestions([e["search_content"] for e in events if e["type_id"] == 3], 10, 20)
    assert not diff_rows(site.search_suggestions(spark, base).collect(), want)


def test_hourly_traffic(spark, case):
    base, rows, events = case
    hour_of = lambda moment: moment.replace(tzinfo=None, minute=0, second=0, microsecond=0)
    record = lambda r: (r["topic"], r["kafka_partition"], r["kafka_offset"])
    arrived = {record(r): hour_of(r["kafka_ts"]) for r in rows}
    kinds = ["visit", "register", "active", "select", "unusable"]
    kind = {e["key"]: kinds[e["type_id"]] for e in events}
    counts = Counter((hour, kind.get(key, "unusable")) for key, hour in arrived.items())
    first, last = min(arrived.values()), max(arrived.values())
    want, now = [], first
    while now <= last:
        for k in kinds:
            past = [counts[now - back * DAY, k] for back in range(1, 8) if now - back * DAY >= first]
            want.append((now, k, counts[now, k], float(median(past)) if past else None))
        now += dt.timedelta(hours=1)
    got = [(r.hour.replace(tzinfo=None), *r[1:]) for r in site.traffic_watch(spark, base).collect()]
    assert not diff_rows(got, want)
