"""Personal data in texts.

Patterns propose spans, checksums confirm those kinds that have one (Luhn for
payment cards, remainder 97 for bank accounts), and words nearby raise or lower
the score.  E-mail addresses, IP addresses, cards and phone numbers that match
their form are always reported; kinds whose form alone proves little, such as
national numbers, need words that speak for them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from sitepulse.llm.frames import documents, with_columns
from sitepulse.llm.spans import SPANS, digest

BASE = ("email", "ip", "card", "phone")
KINDS = (*BASE, "iban", "national_id")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

#: Score of a span by its form, and of a passed checksum.
FORM = {"email": 0.9, "ip": 0.6, "card": 0.4, "phone": 0.6, "iban": 0.4, "national_id": 0.3}
CHECKSUM = 0.4
#: Words within so many characters before or after a span change its score by so much.
NEARBY, FOR, AGAINST = 40, 0.3, -0.3
REPORTED = 0.5
CONTEXT = {
    "email": r"e-?mail|contact|write to", "ip": r"\bip\b|address|host|server", "card": r"card|visa|credit|payment",
    "phone": r"phone|call|tel\b|mobile|fax", "iban": r"iban|bank|account",
    "national_id": r"\bssn\b|social security|national id|tax id",
}
FOR_WORDS = {kind: re.compile(words, re.IGNORECASE) for kind, words in CONTEXT.items()}
AGAINST_WORDS = re.compile(r"\b(?:version|example|order no|invoice no|isbn|part no)\b", re.IGNORECASE)


def luhn(digits: str) -> bool:
    """Whether the digits pass the check that payment cards carry."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def remainder_97(account: str) -> bool:
    """Whether an account number with its country code first passes its check digits."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that do not overlap, found from their @ signs outwards."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            free = domain.end()
            yield start, free
            at = text.find("@", free)
        else:
            at = text.find("@", at + 1)


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """Bank account numbers that pass their check, the longest reading of each.

    What follows a number can look like more groups of it, and what precedes
    one like its start, so shorter readings and later starts are tried too.
    """
    m = IBAN.search(text)
    while m:
        start, end = m.span()
        while end > start and not (15 <= len(account := text[start:end].replace(" ", "")) <= 34 and remainder_97(account)):
            end = text.rfind(" ", start, end)
        if end > start:
            yield start, end
        m = IBAN.search(text, max(end, start + 1))


def _octet(part: str) -> bool:
    return len(part := part.lstrip("0")) <= 3 and int(part or 0) <= 255


def proposed(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """Spans of each kind that have its form and pass its checks: kind, start, end, whether by checksum."""
    for start, end in emails(text):
        yield "email", start, end, False
    for m in IP.finditer(text) if "." in text else ():
        if all(map(_octet, m[0].split("."))):
            yield "ip", *m.span(), False
    for m in CARD.finditer(text):
        if len(m[0]) >= 14 and 14 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits):
            yield "card", *m.span(), True
    for m in PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(c in "0123456789" for c in m[0]) <= 15:
            yield "phone", *m.span(), False
    for start, end in accounts(text):
        yield "iban", start, end, True
    for m in NATIONAL_ID.finditer(text):
        yield "national_id", *m.span(), False


def personal_data(text: str) -> list[tuple[str, int, int, float]]:
    """The spans of personal data in a text with their scores (0 to 1)."""
    found = []
    for kind, start, end, checked in proposed(text):
        around = text[max(0, start - NEARBY):start] + "\n" + text[end:end + NEARBY]
        score = FORM[kind] + CHECKSUM * checked
        score += FOR * bool(FOR_WORDS[kind].search(around)) + AGAINST * bool(AGAINST_WORDS.search(around))
        if kind in BASE or score >= REPORTED:
            found.append((kind, start, end, round(min(max(score, 0.0), 1.0), 2)))
    return found


def with_personal_data(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``pii``, the spans of each text; a null or empty text has none."""
    return with_columns(df, text_col, f"pii {SPANS}", lambda texts: [
        [[dict(zip(("kind", "start", "end", "score"), s)) for s in personal_data(t)] for t in texts]])


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    def row(text: str) -> tuple:
        spans = personal_data(text)
        return *digest(spans, KINDS, BASE), max((s[3] for s in spans), default=0.0)

    added = ", ".join(f"n_{kind} long" for kind in BASE) + ", base_sha256 string, spans string, top_score double"
    return with_columns(documents(spark, base).select("doc_id", "text"), "text", added,
                        lambda texts: zip(*map(row, texts)) if texts else [[]] * 7).drop("text")
