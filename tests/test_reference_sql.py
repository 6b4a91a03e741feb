"""Every report with reference SQL returns exactly the rows the SQL returns."""

from __future__ import annotations

import pytest

from tests.frames import assert_same_rows, duck_connection
from tidemark.plans import reference, reports, runs

NAMES = reference.available()


def query(name):
    return getattr(reports, name, None) or getattr(runs, name)


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck_connection(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck_connection(odd)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sf001(spark, sf001, duck_sf001, name):
    df = query(name)(spark, sf001)
    assert_same_rows(df, duck_sf001, reference.reference_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_odd(spark, odd, duck_odd, name):
    assert_same_rows(query(name)(spark, odd), duck_odd, reference.reference_sql(name))
