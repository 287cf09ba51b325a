"""Brute-force, Spark-free versions of the site message jobs for the tests.

A small recursive-descent JSON reader that also accepts single-quoted
strings and unquoted field names, the validation rules written as plain
Python, and per-job expectations computed from them row by row.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

MIN_MS, MAX_MS = -62135596800000, 253402300799999


class Number:
    """A JSON number with its source text."""

    def __init__(self, text: str):
        self.text = text
        self.is_int = all(ch not in text for ch in ".eE")
        self.value = int(text) if self.is_int else float(text)


class _Reader:
    def __init__(self, s: str):
        self.s, self.i = s, 0

    def ws(self):
        while self.i < len(self.s) and self.s[self.i] in " \t\r\n":
            self.i += 1

    def value(self):
        self.ws()
        if self.i >= len(self.s):
            raise ValueError("end")
        ch = self.s[self.i]
        if ch == "{":
            return self.obj()
        if ch == "[":
            return self.arr()
        if ch in "\"'":
            return self.string()
        if ch == "-" or ch.isdigit():
            return self.number()
        for word, val in (("true", True), ("false", False), ("null", None)):
            if self.s.startswith(word, self.i):
                self.i += len(word)
                return val
        raise ValueError(f"bad value at {self.i}")

    def string(self):
        quote = self.s[self.i]
        self.i += 1
        out = []
        while True:
            if self.i >= len(self.s):
                raise ValueError("open string")
            ch = self.s[self.i]
            if ch == quote:
                self.i += 1
                return "".join(out)
            if ch == "\\":
                self.i += 1
                esc = self.s[self.i]
                if esc == "u":
                    code = int(self.s[self.i + 1:self.i + 5], 16)
                    self.i += 5
                    if 0xD800 <= code < 0xDC00 and self.s.startswith("\\u", self.i):
                        low = int(self.s[self.i + 2:self.i + 6], 16)
                        code = 0x10000 + ((code - 0xD800) << 10) + (low - 0xDC00)
                        self.i += 6
                    out.append(chr(code))
                    continue
                out.append({"n": "\n", "t": "\t", "r": "\r", "b": "\b", "f": "\f"}.get(esc, esc))
                self.i += 1
                continue
            out.append(ch)
            self.i += 1

    def number(self):
        j = self.i
        if self.s[j] == "-":
            j += 1
        while j < len(self.s) and (self.s[j].isdigit() or self.s[j] in ".eE+-"):
            j += 1
        text = self.s[self.i:j]
        self.i = j
        digits = text.lstrip("-")
        if len(digits) > 1 and digits[0] == "0" and digits[1].isdigit():
            raise ValueError("leading zero")
        return Number(text)

    def key(self):
        self.ws()
        if self.s[self.i] in "\"'":
            return self.string()
        j = self.i
        while j < len(self.s) and (self.s[j].isalnum() or self.s[j] in "_$"):
            j += 1
        if j == self.i:
            raise ValueError("bad key")
        k = self.s[self.i:j]
        self.i = j
        return k

    def obj(self):
        self.i += 1
        out = {}
        self.ws()
        if self.s[self.i] == "}":
            self.i += 1
            return out
        while True:
            k = self.key()
            self.ws()
            if self.s[self.i] != ":":
                raise ValueError("colon")
            self.i += 1
            out[k] = self.value()
            self.ws()
            if self.s[self.i] == ",":
                self.i += 1
                continue
            if self.s[self.i] == "}":
                self.i += 1
                return out
            raise ValueError("object")

    def arr(self):
        self.i += 1
        out = []
        self.ws()
        if self.s[self.i] == "]":
            self.i += 1
            return out
        while True:
            out.append(self.value())
            self.ws()
            if self.s[self.i] == ",":
                self.i += 1
                continue
            if self.s[self.i] == "]":
                self.i += 1
                return out
            raise ValueError("array")


def lenient_object(text):
    """The parsed object, or None when ``text`` is not one JSON object."""
    if text is None or not text.strip():
        return None
    r = _Reader(text)
    try:
        v = r.value()
        r.ws()
    except (ValueError, IndexError):
        return None
    return v if isinstance(v, dict) else None


REQUIRED = {0: ["timestamp", "user_id"], 1: ["timestamp"], 2: ["timestamp", "article_id"], 3: ["search_content"]}


def _text(v):
    return v if isinstance(v, str) else v.text


def classify(value):
    """(outcome, event dict or None) of one message value."""
    obj = lenient_object(value)
    if obj is None:
        return "unparsable", None
    tid = obj.get("type_id")
    if tid is None:
        return "dropped", None
    if not (isinstance(tid, Number) and tid.is_int):
        return "bad_type_id", None
    if tid.value not in (0, 1, 2, 3):
        return "dropped", {"type_id": tid.value}
    t = tid.value
    for f in REQUIRED[t]:
        if obj.get(f) is None:
            return "missing_field", None
    for f in REQUIRED[t]:
        v = obj[f]
        if not isinstance(v, (str, Number)):
            return "bad_field", None
        if f == "timestamp" and not (isinstance(v, Number) and v.is_int and MIN_MS <= v.value <= MAX_MS):
            return "bad_field", None
    ts = obj.get("timestamp")
    event_ms = ts.value if isinstance(ts, Number) and ts.is_int and MIN_MS <= ts.value <= MAX_MS else None
    ev = {"type_id": t, "event_ms": event_ms,
          "user_id": _text(obj["user_id"]) if t == 0 else None,
          "article_id": _text(obj["article_id"]) if t == 2 else None,
          "search_content": _text(obj["search_content"]) if t == 3 else None}
    ev["day"] = (dt.date(1970, 1, 1) + dt.timedelta(days=event_ms // 86_400_000)) if event_ms is not None else None
    return "valid", ev


def records(rows):
    """One (key, kafka_ts, value) per distinct record key."""
    seen = {}
    for r in rows:
        key = (r["topic"], r["kafka_partition"], r["kafka_offset"])
        seen.setdefault(key, r)
    return seen


def valid_events(rows):
    out = []
    for key, r in records(rows).items():
        outcome, ev = classify(r["value"])
        if outcome == "valid":
            out.append({**ev, "key": key, "kafka_ts": r["kafka_ts"]})
    return out


def utc_day(ts: dt.datetime) -> dt.date:
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts.date()


def batch_of(ts: dt.datetime) -> dt.datetime:
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    micros = (ts - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=(micros // 5_000_000) * 5_000_000)


def expected(rows) -> dict[str, list[tuple]]:
    """Expected rows of every site message job with default parameters."""
    evs = valid_events(rows)
    out: dict[str, list[tuple]] = {}
    by_type = defaultdict(list)
    for e in evs:
        by_type[e["type_id"]].append(e)
    visits, regs, views, searches = (by_type[i] for i in range(4))

    out["daily_visits"] = list(Counter(e["day"] for e in visits).items())
    users = defaultdict(set)
    for e in visits:
        users[e["day"]].add(e["user_id"])
    out["daily_visitors"] = [(d, len(u)) for d, u in users.items()]
    per_batch = defaultdict(set)
    for e in visits:
        per_batch[e["day"]].add((batch_of(e["kafka_ts"]), e["user_id"]))
    out["daily_visitors_per_batch"] = [(d, len(u)) for d, u in per_batch.items()]
    out["daily_registrations"] = list(Counter(e["day"] for e in regs).items())
    dav = Counter((e["day"], e["article_id"]) for e in views)
    out["daily_article_views"] = [(d, a, n) for (d, a), n in dav.items()]
    av = Counter(e["article_id"] for e in views)
    out["article_views"] = list(av.items())
    sc = Counter(e["search_content"] for e in searches)
    out["search_counts"] = list(sc.items())
    dsc = Counter((e["day"], e["search_content"]) for e in searches if e["day"] is not None)
    out["daily_search_counts"] = [(d, s, n) for (d, s), n in dsc.items()]
    visitor_days = sum(len(u) for u in users.values())
    totals = {"total_visit": len(visits), "total_visit_distinct": visitor_days,
              "total_register": len(regs), "total_active": len(views), "total_search": len(searches)}
    out["metric_totals"] = list(totals.items())
    out["total_visits"] = [("total_visit", totals["total_visit"])]
    out["total_visitor_days"] = [("total_visit_distinct", visitor_days)]
    out["total_registrations"] = [("total_register", totals["total_register"])]
    out["total_article_views"] = [("total_active", totals["total_active"])]
    out["total_searches"] = [("total_search", totals["total_search"])]
    days = sorted({e["day"] for e in visits + regs + views})
    vc, rc, ac = (Counter(e["day"] for e in x) for x in (visits, regs, views))
    out["daily_site_report"] = [(d, vc[d], len(users.get(d, ())), rc[d], ac[d]) for d in days]
    late = Counter()
    allc = Counter()
    for e in visits + regs + views:
        allc[(e["day"], e["type_id"])] += 1
        if utc_day(e["kafka_ts"]) > e["day"]:
            late[(e["day"], e["type_id"])] += 1
    out["late_event_counts"] = [(d, t, n, late[(d, t)]) for (d, t), n in allc.items()]

    def top(counter, n=10):
        ranked = sorted(counter.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:n]
        return [(i + 1, k, v) for i, (k, v) in enumerate(ranked)]

    out["top_articles"] = top(av)
    out["top_searches"] = top(sc)
    per_day = defaultdict(Counter)
    for (d, a), n in dav.items():
        per_day[d][a] = n
    out["daily_top_articles"] = [(d, r, a, n) for d, cnt in per_day.items() for r, a, n in top(cnt)]
    per_day_terms = defaultdict(Counter)
    for (d, s), n in dsc.items():
        per_day_terms[d][s] = n
    out["daily_top_searches"] = [(d, r, s, n) for d, cnt in per_day_terms.items() for r, s, n in top(cnt)]

    counters = []
    for d, n in vc.items():
        counters.append(("visit", d.isoformat(), "count", n))
    for d, u in users.items():
        counters.append(("visit", d.isoformat(), "distinct", len(u)))
    for d, n in rc.items():
        counters.append(("register", d.isoformat(), "count", n))
    for (d, a), n in dav.items():
        counters.append(("active", f"{d.isoformat()}_{a}", "count", n))
    for s, n in sc.items():
        counters.append(("select", s, "count", n))
    for a, n in av.items():
        counters.append(("total", a, "count", n))
    for name, n in totals.items():
        counters.append(("total", name, "count", n))
    out["site_metrics_stream"] = counters

    outcomes = Counter(classify(r["value"])[0] for r in records(rows).values())
    out["reject_counts_by_reason"] = [(o, outcomes.get(o, 0)) for o in
                                      ["valid", "dropped", "unparsable", "bad_type_id", "missing_field", "bad_field"]]
    rej = []
    for key, r in records(rows).items():
        o, _ = classify(r["value"])
        if o not in ("valid", "dropped"):
            rej.append((*key, r["value"], o))
    out["rejected_messages"] = rej
    return out


def encoded_matches(value: str, event: dict) -> bool:
    """Whether a published JSON message carries exactly the event's fields."""
    obj = json.loads(value)
    want = {"type_id": event["type_id"]}
    if event["event_ms"] is not None:
        want["timestamp"] = event["event_ms"]
    field = {0: "user_id", 2: "article_id", 3: "search_content"}.get(event["type_id"])
    if field:
        want[field] = event[field]
    return obj == want
