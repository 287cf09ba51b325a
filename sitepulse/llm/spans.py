"""Columns that describe the spans found in texts."""

from __future__ import annotations

from hashlib import sha256

#: A span is its kind, start and end in code points (end exclusive), and a score.
SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"


def joined(spans: list[tuple], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` of each span by start, then in the order of ``kinds``."""
    return ",".join(f"{s[0]}:{s[1]}:{s[2]}" for s in sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2])))


def digest(spans: list[tuple], kinds: tuple[str, ...], base: tuple[str, ...]) -> tuple:
    """Count of each base kind, SHA-256 over the joined base spans, and all spans joined."""
    own = [s for s in spans if s[0] in base]
    return (*(sum(s[0] == kind for s in own) for kind in base),
            sha256(joined(own, kinds).encode()).hexdigest(), joined(spans, kinds))
