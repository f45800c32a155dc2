"""loadcurve: Spark jobs for electricity-meter interval curves.

Landed curve messages (pipe-delimited daily curves of 96 quarter-hour
readings) are validated, classified by curve kind, enriched with meter, city,
transformer area and collection day from the metering registries, unpivoted
into quarter-hour cells and kept in a month-partitioned, last-write-wins cell
table that can be read as single cells, as wide rows or as daily curves.
Batch and Structured Streaming jobs share the same DataFrame transformations.
"""

__all__ = ["layouts", "schemas", "session"]
