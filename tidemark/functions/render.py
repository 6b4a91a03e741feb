"""Rendering typed source values as the text the raw layer stores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def strip_zeros(text: Column) -> Column:
    """Drop trailing fraction zeros and a bare trailing point: ``12.50 -> 12.5``."""
    return F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+\z", "$1"), r"\.\z", "")


def _via_decimal(text: Column, scale: int) -> Column:
    return strip_zeros(text.try_cast(T.DecimalType(38, scale)).cast(T.StringType()))


def _rounded(c: Column, digits: int) -> Column:
    """A value with so many significant digits as plain text, NULL if that reads back as another one."""
    text = F.format_string(f"%.{digits - 1}E", c.cast("double"))
    return F.when(text.cast("double") == c, _via_decimal(text, 9))


def plain_number_text(c: Column) -> Column:
    """A floating-point value as plain decimal text.

    Spark prints doubles as Java does, with the shortest digits that read
    back as the same value, but switches to an exponent outside
    ``[1e-3, 1e7)``: ``350000000.0`` prints as ``3.5E8``, which the numeric
    guard of the typing layer would reject.  Plain forms only lose a
    trailing ``.0``; exponent forms go through a decimal cast, which keeps
    the same digits (``3.5E8 -> '350000000'``, ``1.0E-5 -> '0.00001'``).
    Large values have at most 9 fraction digits and small ones at most 38,
    so both decimal types hold them exactly; anything beyond keeps Java's
    text.  Java prints some large values with a digit too many (``2.0E23`` as
    ``1.9999999999999998E23``), so fewer digits are tried first for them.  NaN
    and infinities keep their names.
    """
    s = c.cast(T.StringType())
    return (
        F.when(c.isNull(), F.lit(None).cast(T.StringType()))
        .when(~s.contains("E"), F.regexp_replace(s, r"\.0\z", ""))
        .when(s.rlike(r"E[0-9]"), F.coalesce(_rounded(c, 15), _rounded(c, 16), _via_decimal(s, 9), _via_decimal(s, 0), s))
        .otherwise(F.coalesce(_via_decimal(s, 38), s))
    )


def as_raw_text(c: Column, dtype: T.DataType) -> Column:
    """Any source column as raw-layer text.

    Strings are kept byte for byte, booleans become ``true``/``false``,
    integers plain digits, floating-point and decimal numbers plain decimal
    text, and nested values compact JSON with NULL fields kept.
    """
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return plain_number_text(c)
    if isinstance(dtype, T.DecimalType):
        return strip_zeros(c.cast(T.StringType()))
    if isinstance(dtype, (T.StructType, T.MapType, T.ArrayType)):
        return F.to_json(c, {"ignoreNullFields": "false"})
    return c.cast(T.StringType())
