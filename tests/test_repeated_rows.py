"""Rows that are delivered twice, in any table, change no report."""

import inspect

import pytest

from aerobook.plans import audits, customers, operations, reports, revenue
from aerobook.schema import SPECS
from aerobook.tables import Tables
from tests.helpers import bag, spark_rows

QUERIES = [f for module in (reports, revenue, operations, audits, customers) for name, f in vars(module).items()
           if inspect.isfunction(f) and f.__module__ == module.__name__ and not name.startswith("_")
           and list(inspect.signature(f).parameters)[:2] == ["spark", "source"] and not name.startswith("approx_")]


@pytest.fixture(scope="module")
def twice(spark, sf001):
    t = Tables(spark, sf001)
    return t.replace(**{name: t[name].union(t[name]).cache() for name in SPECS})


@pytest.mark.parametrize("query", QUERIES, ids=lambda f: f.__name__)
def test_repeated_rows_count_once(spark, sf001, twice, query):
    assert bag(spark_rows(query(spark, twice))) == bag(spark_rows(query(spark, sf001)))
