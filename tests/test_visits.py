"""Sessions, returning visitors, hourly boards and offsets against plain Python versions."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from sitepulse.compare import diff_rows
from sitepulse.operators import delivery, visits
from sitepulse.plans import site
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    base = f"{data_root}/{request.param}"
    rows = pq.read_table(f"{base}/site_messages.parquet").to_pylist()
    return base, rows, brute.valid_events(rows)


def sessions(events, gap):
    users = defaultdict(list)
    for e in events:
        users[e["user_id"]].append(e["event_ms"])
    out = []
    for user, moments in users.items():
        moments.sort()
        start = last = moments[0]
        n = 0
        for ms in moments:
            if ms - last > gap:
                out.append((user, start, last, n))
                start, n = ms, 0
            last, n = ms, n + 1
        out.append((user, start, last, n))
    return out


def test_sessions_of_the_site(spark, case):
    base, _, events = case
    want = sessions([e for e in events if e["type_id"] == 0], visits.HALF_HOUR_MS)
    got = site.visit_sessions(spark, base)
    assert got.columns == ["user_id", "start_ms", "end_ms", "visits"]
    assert not diff_rows(got.collect(), want)


@pytest.mark.parametrize("gap", [0, 1, 7, 1000])
def test_sessions_when_one_user_sends_most_visits(spark, gap):
    rng = random.Random(gap)
    midnight = 86_400_000 * 20_000
    rows = [{"type_id": 0, "user_id": rng.choice(["monitor"] * 8 + ["a", "b", ""]),
             "event_ms": midnight + rng.choice([-1, 1]) * int(1.01 ** rng.randrange(900))} for _ in range(3000)]
    rows += [{"type_id": 0, "user_id": "old", "event_ms": -ms} for ms in (5, 12, 19, 40, 62135596800000)]
    df = spark.createDataFrame([(r["type_id"], r["user_id"], r["event_ms"]) for r in rows],
                               "type_id int, user_id string, event_ms long")
    assert not diff_rows(visits.visit_sessions(df, gap).collect(), sessions(rows, gap))


def test_returning_visitors(spark, case):
    base, _, events = case
    users = defaultdict(set)
    for e in events:
        if e["type_id"] == 0:
            users[e["day"]].add(e["user_id"])
    before = lambda day: users.get(day - dt.timedelta(days=1), set()) if day > dt.date.min else set()
    want = [(day, len(some), len(some & before(day))) for day, some in list(users.items())]
    assert not diff_rows(site.visitor_retention(spark, base).collect(), want)


def hour_of(moment):
    return moment.replace(tzinfo=None, minute=0, second=0, microsecond=0)


def boards(rows, events, n):
    hours = defaultdict(list)
    for e in events:
        if e["type_id"] in (2, 3):
            hours[hour_of(e["kafka_ts"])].append(e)
    now, last = (hour_of(f(r["kafka_ts"] for r in rows)) for f in (min, max))
    counts, out = {"articles": Counter(), "searches": Counter()}, []
    while now <= last:
        for e in hours[now]:
            counts["articles" if e["type_id"] == 2 else "searches"][e["article_id"] or e["search_content"] or ""] += 1
        now += dt.timedelta(hours=1)
        for board, of_key in counts.items():
            best = sorted(of_key.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:n]
            out += [(now, board, rank, key, count) for rank, (key, count) in enumerate(best, 1)]
    return out


@pytest.mark.parametrize("n", [1, 10])
def test_hourly_boards(spark, case, n):
    base, rows, events = case
    got = [(r.hour_end.replace(tzinfo=None), *r[1:]) for r in site.hourly_leaderboard_history(spark, base, n).collect()]
    assert not diff_rows(got, boards(rows, events, n))
    last = max(r[0] for r in got)
    for board, job in (("articles", site.top_articles), ("searches", site.top_searches)):
        assert sorted(r[2:] for r in got if r[:2] == (last, board)) == sorted(map(tuple, job(spark, base, n).collect()))


def test_delivery_audit(spark, case):
    base, rows, _ = case
    seen = defaultdict(Counter)
    for r in rows:
        seen[r["topic"], r["kafka_partition"]][r["kafka_offset"]] += 1
    want = [(*key, min(c), max(c), len(c), max(c) - min(c) + 1 - len(c), sum(c.values()) - len(c)) for key, c in seen.items()]
    assert not diff_rows(site.delivery_audit(spark, base).collect(), want)


def test_offsets_at_the_ends_of_bitmaps(spark):
    offsets = [0, 0, 1, 32767, 32768, 32769, 65536, 65537, 65537, 10 ** 12]
    df = spark.createDataFrame([("t", 1, o) for o in offsets], "topic string, kafka_partition int, kafka_offset long")
    n = len(set(offsets))
    assert [tuple(r) for r in delivery.delivery_audit(df).collect()] == [("t", 1, 0, 10 ** 12, n, 10 ** 12 + 1 - n, len(offsets) - n)]
