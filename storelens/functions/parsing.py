"""Lenient parsers for the text fields of raw upstream files.

Every parser is a plain Column expression, so it stays inside whole-stage
codegen and is evaluated row by row with no dependence on other rows.
Unreadable input never raises; it becomes SQL NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Surrounding whitespace that upstream exports leave around values.
_BLANKS = " \t\n\r\f\u000b"

# The three accepted timestamp layouts: a date, or a date and a time joined
# by a blank or by 'T'. Hours run 00-23; the calendar check is left to the cast.
TIMESTAMP_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$"
)

# A finite decimal number: optional sign, digits with an optional fraction,
# optional exponent. Words such as NaN or Infinity do not match.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_INF = float("inf")


def strip_blanks(col: Column) -> Column:
    """Remove leading and trailing whitespace (blanks, tabs, line breaks)."""
    return F.trim(col, F.lit(_BLANKS))


def parse_timestamp_text(col: Column) -> Column:
    """Parse ISO date or date-time text into a naive timestamp, else NULL.

    Impossible calendar values (February 30, month 13) fail the cast and give
    NULL; a date alone means midnight.
    """
    text = strip_blanks(col)
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))


def parse_number_text(col: Column) -> Column:
    """Parse decimal text into a finite double, else NULL."""
    text = strip_blanks(col)
    value = text.try_cast("double")
    return F.when(text.rlike(NUMBER_TEXT) & (F.abs(value) < F.lit(_INF)), value)


def as_timestamp(col: Column, dtype: T.DataType) -> Column:
    """Read a column of any incoming type as a naive timestamp."""
    if isinstance(dtype, T.StringType):
        return parse_timestamp_text(col)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return col.cast("timestamp_ntz")
    return F.lit(None).cast("timestamp_ntz")


def as_number(col: Column, dtype: T.DataType) -> Column:
    """Read a column of any incoming type as a finite double, else NULL."""
    if isinstance(dtype, T.StringType):
        return parse_number_text(col)
    if isinstance(dtype, T.NumericType):
        value = col.cast("double")
        return F.when(F.abs(value) < F.lit(_INF), value)
    return F.lit(None).cast("double")


def as_long(col: Column, dtype: T.DataType) -> Column:
    """Read an identifier column as a long; text that is not an integer is NULL."""
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return col.cast("long")
    if isinstance(dtype, T.StringType):
        text = strip_blanks(col)
        return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("long"))
    if isinstance(dtype, T.NumericType):
        value = col.cast("double")
        return F.when(value == F.floor(value), value.try_cast("long"))
    return F.lit(None).cast("long")
