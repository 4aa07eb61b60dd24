"""Structured Streaming jobs over rating deliveries."""

from marquee.streaming.ratings import (
    hourly_windows,
    latest_totals,
    start_counts,
    start_hourly_windows,
    start_ingest,
)

__all__ = ["hourly_windows", "latest_totals", "start_counts", "start_hourly_windows", "start_ingest"]
