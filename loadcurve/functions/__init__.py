"""Column expressions shared by batch and streaming jobs.

Everything here is built from Spark's own functions, so it stays inside
whole-stage code generation; none of it runs Python per row.
"""

from loadcurve.functions.keys import build_row_key, parse_row_key
from loadcurve.functions.readings import is_numeric_reading, numeric_value
from loadcurve.functions.records import (curve_kind, decode_measure, measure_code, record_fields,
                                         record_text, strict_long)
from loadcurve.functions.time import (day_token, slot_clock, slot_end, token_date, utc_date,
                                      year_month)

__all__ = [
    "build_row_key", "parse_row_key", "is_numeric_reading", "numeric_value", "curve_kind",
    "decode_measure", "measure_code", "record_fields", "record_text", "strict_long", "day_token",
    "slot_clock", "slot_end", "token_date", "utc_date", "year_month",
]
