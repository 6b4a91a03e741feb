"""Guarded casts and text rendering, value by value."""

from __future__ import annotations

import decimal

import pytest
from pyspark.sql import functions as F

from tidemark.functions import casts, render

D = decimal.Decimal


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, numeric, integer, boolean",
    [
        (None, None, None, None),
        ("", None, None, None),
        ("n/a", None, None, None),
        ("on", None, None, None),
        (" true ", None, None, None),
        ("1", D("1"), 1, True),
        ("0", D("0"), 0, False),
        ("007", D("7"), 7, None),
        ("12.0", D("12"), None, None),
        ("-0.50", D("-0.5"), None, None),
        ("+12", None, None, None),
        (" 12", None, None, None),
        ("12\n", None, None, None),
        ("1e5", None, None, None),
        (".5", None, None, None),
        ("5.", None, None, None),
        ("1,000", None, None, None),
        ("Yes", None, None, True),
        ("T", None, None, True),
        ("No", None, None, False),
        ("FALSE", None, None, False),
    ],
)
def test_guards(spark, text, numeric, integer, boolean):
    got = one(spark, casts.safe_numeric, text)
    assert (got if got is None else got.normalize()) == (numeric if numeric is None else numeric.normalize())
    assert one(spark, casts.safe_integer, text) == integer
    assert one(spark, casts.safe_boolean, text) == boolean


def test_integer_overflow_fails_the_job_by_default(spark):
    with pytest.raises(Exception):
        one(spark, casts.safe_integer, "2147483648")
    assert one(spark, lambda c: casts.safe_integer(c, on_error="null"), "2147483648") is None
    assert one(spark, casts.safe_numeric, "2147483648") == D("2147483648")


def test_numeric_bounds(spark):
    assert one(spark, casts.safe_numeric, "1" * 30) is None
    assert one(spark, casts.safe_numeric, "1" * 29) == D("1" * 29)
    assert one(spark, casts.safe_numeric, "1.0000000005") == D("1.000000001")


def test_dates_and_stamps(spark):
    import datetime as dt

    assert one(spark, casts.text_to_date, "2026-2-5") == dt.date(2026, 2, 5)
    assert one(spark, casts.text_to_date, "") is None
    assert one(spark, casts.text_to_date, "garbage") is None
    same = dt.datetime(2026, 2, 13, 14, 55, 34, 10000)
    for text in ("2026-02-13T06:55:34.010-0800", "2026-02-13T20:25:34.010+05:30", "2026-02-13T14:55:34.010Z",
                 "2026-02-13T14:55:34.010+0000"):
        assert one(spark, casts.text_to_utc, text) == same
    assert one(spark, casts.text_to_utc, "59.999+0000") is None
    with pytest.raises(Exception):
        one(spark, lambda c: casts.text_to_utc(c, on_error="raise"), "59.999+0000")


@pytest.mark.parametrize(
    "value, text",
    [
        (350000000.0, "350000000"), (12.0, "12"), (90.0, "90"), (12.5, "12.5"), (-390721.34, "-390721.34"),
        (1e-05, "0.00001"), (0.0, "0"), (48500000000.0, "48500000000"), (1.25e20, "125000000000000000000"),
        (None, None),
    ],
)
def test_plain_number_text(spark, value, text):
    assert one(spark, render.plain_number_text, value, "double") == text
    if text is not None:
        assert float(text) == value
