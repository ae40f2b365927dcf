"""Structured Streaming jobs over change logs."""

from ferry.streaming.changes import BUCKET, append_stream, distinct_count_stream, upsert_stream

__all__ = ["BUCKET", "append_stream", "distinct_count_stream", "upsert_stream"]
