"""Structured Streaming maintenance of rollups and the event table."""

from rollbucket.streaming.maintain import (
    FlushPolicy,
    change_stream,
    ingest_archive_stream,
    maintain,
)

__all__ = ["FlushPolicy", "change_stream", "ingest_archive_stream", "maintain"]
