"""Scalar column functions: dedup key and hash, text forms, date keys and display times."""

from .dates import (
    batch_key,
    display_day,
    key_to_date,
    listing_url,
    parse_display_time,
    parse_display_time_by_field,
    week_start,
)
from .text import (
    absolute_url,
    code_points,
    dedup_text,
    dup_hash,
    last_segment,
    nfc,
    normalized_comment,
    remove_newlines,
    row_digest,
    strip_space,
    words,
)

__all__ = [
    "absolute_url",
    "batch_key",
    "code_points",
    "dedup_text",
    "display_day",
    "dup_hash",
    "key_to_date",
    "last_segment",
    "listing_url",
    "nfc",
    "normalized_comment",
    "parse_display_time",
    "parse_display_time_by_field",
    "remove_newlines",
    "row_digest",
    "strip_space",
    "week_start",
    "words",
]
