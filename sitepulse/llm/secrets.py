"""Secrets in texts: assigned credentials, access keys, long hex strings, and hard-to-guess passwords.

Values that stand where a credential is spoken of are judged by how many
guesses they would take.  The cheapest way to build a value from known words,
dates, repeats, keyboard walks and characters tried by brute force is found by
dynamic programming; values that stay costly are reported.
"""

from __future__ import annotations

import re
from math import log10

from pyspark.sql import DataFrame, SparkSession

from sitepulse.llm.frames import documents, with_columns
from sitepulse.llm.spans import SPANS, digest

BASE = ("assign", "access", "hex")
KINDS = (*BASE, "credential")

ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Words that announce a credential, up to where its value starts.
WORDS = (r"(?:password|passwd|passphrase|passcode|pwd|secret|credentials?|auth(?:orization)?|bearer|login|token"
         r"|private[ _-]?key|api[ _-]?key)")
CONTEXT = re.compile(rf"{WORDS}(?:[\"'`]?\x20*[:=]+\x20*|(?:\x20+is)?\x20+)(?=[!-~])", re.IGNORECASE | re.ASCII)
#: A value in quotes goes to the closing one, any other to the next space.
VALUE = re.compile(r"([\"'`])((?:\\[!-~]|(?!\1)[!-~])++)|\(?([!-~]++)")
#: One word or two joined ones, as in prose.
PROSE = re.compile(r"(?:[A-Z]?[a-z]++|[A-Z]++)(?:[^A-Za-z0-9]{0,2}(?:[A-Z]?[a-z]++|[A-Z]++))?")

#: Common parts of passwords, the most common first.
COMMON = """123456 password 12345678 qwerty 12345 111111 letmein admin welcome monkey dragon master login abc123
iloveyou sunshine princess football shadow superman secret test guest root user changeme default summer winter
spring autumn hello love god money pass access server database company example token""".split()
RANKS = {word: rank for rank, word in enumerate(COMMON, 1)}
LONGEST_COMMON = max(map(len, COMMON))
KEY_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
NEXT_KEYS = {a + b for row in KEY_ROWS for line in (row, row[::-1]) for a, b in zip(line, line[1:])}
LOOKALIKES = str.maketrans("@4301$57!", "aaeoissti")
DATE = re.compile(r"(?:19|20)[0-9]{2}(?:[-/._]?(?:0[1-9]|1[0-2])(?:[-/._]?(?:0[1-9]|[12][0-9]|3[01]))?)?")

#: Guesses as powers of ten: a letter run taken for some word, a year, a full date, a character by brute force.
ANY_WORD, YEAR, FULL_DATE, CHARACTER = 5.0, 2.0, 4.5, 1.0
#: Values that take more guesses than this are secrets.
STRONG = 10.0


def guess_cost(value: str) -> float:
    """The power of ten of the guesses that the cheapest split of ``value`` takes."""
    n = len(value)
    plain = value.lower()
    spelled = plain.translate(LOOKALIKES)
    best = [0.0] + [float("inf")] * n
    run = walk = same = 0  # where the letters, keys next to each other and equal characters before i began
    for i in range(1, n + 1):
        if i > 1:
            pair = plain[i - 2:i]
            run = run if value[i - 1].isalpha() and value[i - 2].isalpha() and not (
                value[i - 2].islower() and value[i - 1].isupper()) else i - 1
            walk = walk if pair in NEXT_KEYS else i - 1
            same = same if pair[0] == pair[1] else i - 1
        cost = best[i - 1] + CHARACTER
        if value[i - 1].isalpha() and i - run >= 3:
            cost = min(cost, best[run] + ANY_WORD)
        if i - walk >= 3:
            cost = min(cost, best[walk] + log10(len(NEXT_KEYS) * (i - walk)))
        if i - same >= 3:
            cost = min(cost, best[same] + CHARACTER + log10(i - same))
        for length in range(3, min(LONGEST_COMMON, i) + 1):
            if rank := RANKS.get(plain[i - length:i]) or 2 * RANKS.get(spelled[i - length:i], 0):
                cost = min(cost, best[i - length] + log10(rank + 1) + 0.3 * (plain[i - length:i] != value[i - length:i]))
        for length in (4, 6, 7, 8, 10):
            if length <= i and DATE.fullmatch(value, i - length, i):
                cost = min(cost, best[i - length] + (YEAR if length == 4 else FULL_DATE))
        for period in (2, 3, 4, 5, 6):  # the same group of characters again
            if i >= 2 * period and value[i - period:i] == value[i - 2 * period:i - period]:
                cost = min(cost, best[i - period] + log10(2))
        best[i] = cost
    return best[n]


def secrets(text: str) -> list[tuple[str, int, int, float, int]]:
    """The secrets in a text: kind, start, end, guess cost of the value, and where the value starts."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span(), guess_cost(m[2]), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span(), float(m.end() - m.start()), m.start()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), float(m.end() - m.start()), m.start()) for m in HEX.finditer(text)]
    taken = sorted((s[4], s[2]) for s in found)
    free = first = 0
    for m in CONTEXT.finditer(text):
        if m.end() < free or not (v := VALUE.match(text, m.end())):
            continue
        start, end = v.span(2) if v[1] else v.span(3)
        if not v[1]:
            end = start + len(v[3].rstrip("\"'`).,;:!?"))
        while first < len(taken) and taken[first][1] <= start:
            first += 1
        if first < len(taken) and taken[first][0] <= start and end <= taken[first][1]:
            continue  # found whole already
        value = text[start:end]
        if len(value) >= 8 and not PROSE.fullmatch(value) and (cost := guess_cost(value)) >= STRONG:
            found.append(("credential", start, end, cost, start))
            free = end
    return found


def redacted(text: str) -> str:
    """The text with the value of each secret replaced by its kind in brackets."""
    parts, free = [], 0
    for kind, _, end, _, start in sorted(secrets(text), key=lambda s: (s[4], -s[2])):
        if start >= free:
            parts += [text[free:start], f"[{kind}]"]
        free = max(free, end)
    return "".join(parts) + text[free:] if parts else text


def with_secrets(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``secrets``, the spans of each text with their guess costs; a null or empty text has none."""
    return with_columns(df, text_col, f"secrets {SPANS}", lambda texts: [
        [[dict(zip(("kind", "start", "end", "score"), s)) for s in secrets(t)] for t in texts]])


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    def row(text: str) -> tuple:
        spans = secrets(text)
        return *digest(spans, KINDS, BASE), max((s[3] for s in spans), default=0.0)

    added = ", ".join(f"n_{kind} long" for kind in BASE) + ", base_sha256 string, spans string, top_guess_cost double"
    return with_columns(documents(spark, base).select("doc_id", "text"), "text", added,
                        lambda texts: zip(*map(row, texts)) if texts else [[]] * 6).drop("text")


def with_secrets_redacted(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Corpus stage: replace secrets in the texts and bring ``n_chars`` in line; no document goes."""
    def clean(texts: list[str]) -> list:
        new = [redacted(t) for t in texts]
        return [new, list(map(len, new))]

    return with_columns(docs, "text", "text string, n_chars long", clean).select(*docs.columns)
