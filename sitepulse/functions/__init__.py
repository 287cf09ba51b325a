"""Column expressions shared by the operators; all run inside the JVM."""

from sitepulse.functions.dates import (
    MAX_EPOCH_MS,
    MIN_EPOCH_MS,
    batch_start,
    epoch_ms_to_day,
    utc_day,
)
from sitepulse.functions.text import decode_body, nth_field, split_fields, split_tokens

__all__ = [
    "MAX_EPOCH_MS",
    "MIN_EPOCH_MS",
    "batch_start",
    "decode_body",
    "epoch_ms_to_day",
    "nth_field",
    "split_fields",
    "split_tokens",
    "utc_day",
]
