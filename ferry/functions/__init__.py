"""Column expressions shared by the operators."""

from ferry.functions.columns import (
    hhmmss_hours, hhmmss_seconds, is_true, not_true, sha1_text, typed_null, utc_date, utc_literal,
    utc_month, weekday_sunday_seven,
)

__all__ = [
    "hhmmss_hours", "hhmmss_seconds", "is_true", "not_true", "sha1_text", "typed_null", "utc_date",
    "utc_literal", "utc_month", "weekday_sunday_seven",
]
