"""Lenient readers for period and measure values that arrive as text.

Release files send years such as ``2014``, ``2014.0`` or `` 2014`` and rates
such as ``412.3``, ``NA`` or ``1,204.5``. These helpers turn such text into
typed values without ever raising: anything that is not a plain decimal
number becomes NULL. All of them are built-in column expressions, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal number, optionally signed, with an optional exponent, and
# outer white space allowed.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# The same, or one of the spellings of not-a-number and infinity that a rate
# may carry.
RATE_PATTERN = (r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
                r"|[+-]?([nN][aA][nN]|[iI][nN][fF]([iI][nN][iI][tT][yY])?))\s*$")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_time(c: Column | str) -> Column:
    """The UTC wall-clock time of a timestamp, in any session time zone and when clocks go back."""
    seconds = (F.unix_micros(_col(c).cast("timestamp")) / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def parse_number(c: Column | str) -> Column:
    """Text read as a decimal number (double); NULL when it is not one.

    The cast itself ignores outer white space, so the text is not trimmed
    first; the pattern only keeps out forms a cast would also accept, such as
    hexadecimal or type-suffixed numbers.
    """
    s = _col(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def parse_rate(c: Column | str) -> Column:
    """A measure read as a double.

    Plain decimals parse, and so do NaN and (signed) Infinity; words such as
    ``NA``, ``n/a`` or ``~``, thousands separators, and empty text give NULL.
    """
    s = _col(c)
    return F.when(s.rlike(RATE_PATTERN), s.try_cast("double"))


def parse_period(c: Column | str) -> Column:
    """A period read as a decimal number and truncated toward zero to an int.

    ``2015.0`` and `` 2014`` give 2015 and 2014; spans such as
    ``2010 - 2019``, words, empty text and NULL give NULL. Plain integer text,
    by far the most common form, takes a cheaper integer cast first; that cast
    accepts nothing that is not a plain decimal.
    """
    return F.coalesce(_col(c).try_cast("int"), parse_number(c).try_cast("int"))


def as_period(df_type: T.DataType, c: Column | str) -> Column:
    """Read a period column of any type as an int, parsing only text."""
    if isinstance(df_type, T.StringType):
        return parse_period(c)
    if isinstance(df_type, (T.IntegerType,)):
        return _col(c)
    return _col(c).try_cast("double").try_cast("int")


def as_measure(df_type: T.DataType, c: Column | str) -> Column:
    """Read a measure column of any type as a double, parsing only text."""
    if isinstance(df_type, T.StringType):
        return parse_rate(c)
    if isinstance(df_type, T.DoubleType):
        return _col(c)
    return _col(c).try_cast("double")


def is_finite(c: Column | str) -> Column:
    """True for a value that is neither NaN nor infinite (NULL stays NULL)."""
    v = _col(c)
    return ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def finite_value(c: Column | str) -> Column:
    """True only for a present, finite value.

    Written with a single reference to the value, since NaN compares above
    infinity: filters pushed below a projection then evaluate the parse once.
    """
    return F.abs(_col(c)) < F.lit(float("inf"))


def is_missing(c: Column | str, data_type: T.DataType) -> Column:
    """NULL, or NaN for floating-point columns; text is never NaN."""
    v = _col(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return v.isNull() | F.isnan(v)
    return v.isNull()
