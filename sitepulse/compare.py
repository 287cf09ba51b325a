"""Result comparison used to check jobs against expected-result SQL.

Rows are normalised (timestamps to naive UTC, arrays to tuples, floats
rounded) and compared as multisets, so row order never matters.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    return v


def normalise_rows(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in rows)


def diff_rows(left, right, limit: int = 5) -> str:
    """Empty when both row collections are equal as multisets."""
    a, b = normalise_rows(left), normalise_rows(right)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"{sum(a.values())} vs {sum(b.values())} rows; only left {only_a}; only right {only_b}"
