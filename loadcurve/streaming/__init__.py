"""Structured Streaming jobs: the curve ingest and its running totals."""

from loadcurve.streaming.ingest import start_ingest_stream, writer_id_for

__all__ = ["start_ingest_stream", "writer_id_for"]
