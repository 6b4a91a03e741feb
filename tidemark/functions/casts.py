"""Guarded casts from landed text to typed columns.

Raw tables hold every field as text written by several loaders, so a value
can be ``''``, ``n/a``, ``1e5``, ``' 1200'`` or ``1,200.00``.  A plain
``try_cast`` accepts blanks, signs, exponents and bare points, so numbers and
integers are first matched against an anchored pattern (``\\A…\\z``; Java's
``$`` would also accept a trailing newline).  All functions turn ``''`` into
NULL first and trim nothing.  They are built-in expressions, so they stay in
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Full-text patterns of a plain decimal number and a plain integer.
NUMERIC_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
INTEGER_PATTERN = r"\A-?[0-9]+\z"

# Lower-cased words read as true and as false.
TRUE_WORDS = ("true", "t", "1", "yes", "y")
FALSE_WORDS = ("false", "f", "0", "no", "n")

# Default type of typed numbers: 29 integer digits and 9 decimals.
NUMERIC_TYPE = T.DecimalType(38, 9)

# Layout of date text: year, then one- or two-digit month and day.
DATE_FORMAT = "yyyy-M-d"

_ON_ERROR = ("null", "raise")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _check(on_error: str) -> None:
    if on_error not in _ON_ERROR:
        raise ValueError(f"on_error must be one of {_ON_ERROR}, got {on_error!r}")


def blank_to_null(c: Column | str) -> Column:
    """``''`` becomes NULL; anything else, blanks included, is kept."""
    return F.nullif(_col(c), F.lit(""))


def safe_numeric(c: Column | str, dtype: T.DecimalType = NUMERIC_TYPE) -> Column:
    """Text matching ``-?digits(.digits)?`` in full, as a decimal; else NULL.

    Values past the type's scale round half up; values with more integer
    digits than the type holds become NULL, where the cast-failure checks
    count them.
    """
    v = blank_to_null(c)
    return F.when(v.rlike(NUMERIC_PATTERN), v.try_cast(dtype)).otherwise(
        F.lit(None).cast(dtype)
    )


def safe_integer(c: Column | str, on_error: str = "raise") -> Column:
    """Text matching ``-?digits`` in full, as an int; so ``'12.0'`` is NULL.

    A value that passes the pattern but lies outside the int range fails the
    job by default (under ANSI mode), because it means the column is not
    what the model says; ``on_error='null'`` turns it into NULL instead.
    """
    _check(on_error)
    v = blank_to_null(c)
    typed = v.cast(T.IntegerType()) if on_error == "raise" else v.try_cast(T.IntegerType())
    return F.when(v.rlike(INTEGER_PATTERN), typed).otherwise(F.lit(None).cast(T.IntegerType()))


def safe_boolean(c: Column | str) -> Column:
    """Case-insensitive yes/no words as a boolean; anything else is NULL."""
    v = F.lower(blank_to_null(c))
    return (
        F.when(v.isin(*TRUE_WORDS), F.lit(True))
        .when(v.isin(*FALSE_WORDS), F.lit(False))
        .otherwise(F.lit(None).cast(T.BooleanType()))
    )


def text_to_date(c: Column | str, on_error: str = "null") -> Column:
    """``YYYY-M-D`` text (one- or two-digit month and day) as a date."""
    _check(on_error)
    v = blank_to_null(c)
    if on_error == "raise":
        return F.to_date(v, DATE_FORMAT)
    return F.try_to_date(v, DATE_FORMAT)


#: A date, a time and an offset, with nothing around them.
STAMP_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}[T ]\d{1,2}:\d{1,2}(:\d{1,2}(\.\d*)?)?(Z|[+-]\d{2}:?\d{2})\z"


def text_to_utc(c: Column | str, on_error: str = "null") -> Column:
    """ISO date-time text ending in ``Z``, ``±hhmm`` or ``±hh:mm`` as a UTC instant.

    Unparseable text becomes NULL by default, so one truncated stamp does not
    stop a whole refresh; ``on_error='raise'`` fails the job instead.
    """
    _check(on_error)
    v = blank_to_null(c)
    if on_error == "raise":
        bad = F.raise_error(F.concat(F.lit("not a time stamp: "), v)).cast(T.TimestampType())
        return F.when(v.isNull() | v.rlike(STAMP_PATTERN), v.cast(T.TimestampType())).otherwise(bad)
    return F.when(v.rlike(STAMP_PATTERN), v.try_cast(T.TimestampType()))
