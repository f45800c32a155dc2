"""Record text, field splitting, kind detection and measure decoding."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadcurve.layouts import LAYOUTS

DELIMITER = "|"


def record_text(msg_value: Column | str) -> Column:
    """The message value as text, byte for byte; null stays null."""
    return F.col(msg_value).cast("string") if isinstance(msg_value, str) else msg_value.cast("string")


def record_fields(record: Column | str) -> Column:
    """Split at every '|' with no quoting or trimming, dropping trailing empty fields.

    Trailing delimiters are removed first, in time linear in the record; a final
    CR LF keeps the fields before it. A record of delimiters only gives an empty array.
    """
    rec = F.col(record) if isinstance(record, str) else record
    trimmed = F.rtrim(rec, F.lit(DELIMITER))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"\|", -1))


def strict_long(text: Column) -> Column:
    """A 64-bit integer when the text is an optional sign then ASCII digits and fits, else null."""
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint"))


def curve_kind(record: Column) -> Column:
    """The first layout whose marker the record contains, case-sensitively; null if none."""
    expr = None
    for layout in LAYOUTS:
        hit = record.contains(layout.marker)
        expr = F.when(hit, F.lit(layout.kind)) if expr is None else expr.when(hit, F.lit(layout.kind))
    return expr


def _by_kind(kind: Column, per_layout) -> Column:
    expr = None
    for layout in LAYOUTS:
        value = per_layout(layout)
        cond = kind == F.lit(layout.kind)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def measure_code(kind: Column, fields: Column) -> Column:
    """The code field of the kind's layout, text unchanged."""
    return _by_kind(kind, lambda layout: F.get(fields, layout.code_field))


def readings(kind: Column, fields: Column) -> Column:
    """The kind's 96 readings, or null when the record is too short for its layout."""
    return _by_kind(kind, lambda layout: F.when(
        F.size(fields) >= layout.fields_needed,
        F.slice(fields, layout.first_reading + 1, 96)))


def fields_needed(kind: Column) -> Column:
    return _by_kind(kind, lambda layout: F.lit(layout.fields_needed))


def decode_measure(kind: Column, code: Column) -> Column:
    """Map a code to its label for the kind; unknown codes and codes without labels pass through."""
    def label(layout):
        if not layout.codes:
            return code
        mapping = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in layout.codes.items()))
        return F.coalesce(F.try_element_at(mapping, code), code)
    return _by_kind(kind, label)


def record_day(kind: Column, fields: Column) -> Column:
    """The curve's own collection date from its header, or null when it is not a yyyy-MM-dd date."""
    text = _by_kind(kind, lambda layout: F.get(fields, layout.date_field))
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))
