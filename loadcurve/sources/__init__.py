"""Readers: landed messages (batch or stream), registries, curve tables and the cell table."""

from loadcurve.sources.cells import read_cell_versions
from loadcurve.sources.messages import read_message_stream, read_messages
from loadcurve.sources.tables import MeterTables

__all__ = ["read_cell_versions", "read_message_stream", "read_messages", "MeterTables"]
