"""String expressions: the word tokenizer, delimited fields, body decoding."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(value: Column) -> Column:
    """Tokens of a line split at every U+0020 space, trailing empties dropped.

    Inner and leading double spaces give empty tokens, an empty line gives a
    single empty token and a line of spaces gives none; tabs, case and
    punctuation are left alone.  ``rtrim`` strips only U+0020.
    """
    trimmed = F.rtrim(value)
    return (
        F.when(value == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def _literal_pattern(sep: str) -> str:
    return "".join("\\" + ch if re.match(r"[^A-Za-z0-9 ,_]", ch) else ch for ch in sep)


def split_fields(value: Column, sep: str) -> Column:
    """All fields of a delimited line, splitting at every ``sep``, no trimming."""
    return F.split(value, _literal_pattern(sep), -1)


def nth_field(value: Column, sep: str, n: int) -> Column:
    """The ``n``-th (0-based) field of a delimited line, null when absent."""
    return F.get(split_fields(value, sep), n)


# Bytes (read as characters of the same number) that belong to no UTF-8 sequence:
# those that start none, starts whose sequence is cut off or wrong, and stray followers.
_NEXT = r"[\x80-\xBF]"
_TWO_OF_3 = rf"(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF]{_NEXT}|\xED[\x80-\x9F])"
_TWO_OF_4 = rf"(?:\xF0[\x90-\xBF]|[\xF1-\xF3]{_NEXT}|\xF4[\x80-\x8F])"
_STRAY_BYTE = "|".join([
    r"[\xC0\xC1\xF5-\xFF]",
    rf"[\xC2-\xDF](?!{_NEXT})",
    rf"(?=[\xE0-\xEF])(?!{_TWO_OF_3}{_NEXT}).",
    rf"(?=[\xF0-\xF4])(?!{_TWO_OF_4}{_NEXT}{_NEXT}).",
    rf"{_NEXT}(?<![\xC2-\xDF]{_NEXT})(?!(?<={_TWO_OF_3}){_NEXT})(?<!{_TWO_OF_3}{_NEXT})"
    rf"(?!(?<={_TWO_OF_4}){_NEXT}{_NEXT})(?!(?<={_TWO_OF_4}{_NEXT}){_NEXT})(?<!{_TWO_OF_4}{_NEXT}{_NEXT})",
])
_REPLACEMENT = "\uFFFD".encode().decode("latin-1")


def decode_body(body: Column) -> Column:
    """Bytes to text: each byte outside a valid UTF-8 sequence becomes U+FFFD,
    then U+0000..U+0020 are stripped from both ends (spaces, tabs, CR, LF and
    control bytes)."""
    plain = body.cast("string")
    as_characters = F.decode(body, "ISO-8859-1")
    mended = F.encode(F.regexp_replace(as_characters, _STRAY_BYTE, _REPLACEMENT), "ISO-8859-1").cast("string")
    text = F.when(F.is_valid_utf8(plain), plain).otherwise(mended)
    return F.regexp_replace(text, r"^[\x{0}-\x{20}]+|[\x{0}-\x{20}]+\z", "")
