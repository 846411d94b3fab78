"""Structured Streaming jobs over the contract feed."""

from .contracts import (
    StreamPaths,
    accepted_rows,
    accepted_stream,
    annotate_batch,
    monthly_volume_stream,
    read_accepted,
    read_feed_stream,
    rejected_rows,
    validate_stream,
)
from .corrections import CORRECTION_SCHEMA, corrections_stream, read_corrections

__all__ = [
    "CORRECTION_SCHEMA",
    "StreamPaths",
    "accepted_rows",
    "accepted_stream",
    "annotate_batch",
    "corrections_stream",
    "monthly_volume_stream",
    "read_accepted",
    "read_corrections",
    "read_feed_stream",
    "rejected_rows",
    "validate_stream",
]
