"""Reading text checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def is_numeric_reading(value: Column) -> Column:
    """An optional '-', digits, optionally '.' and digits; nothing else, not even spaces or CR LF."""
    return value.rlike(NUMERIC_PATTERN)


def numeric_value(value: Column) -> Column:
    """The reading as a double when it is numeric, else null."""
    return F.when(is_numeric_reading(value), value.cast("double"))
