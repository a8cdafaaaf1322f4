"""Each query with DuckDB SQL beside it must return the same rows at sf0.01."""

import importlib

import pytest

from tests.conftest import duck_over
from tests.helpers import assert_same_bag

MODULES = ["aerobook.plans.reports", "aerobook.plans.operations", "aerobook.plans.customers",
           "aerobook.plans.audits", "aerobook.plans.passengers", "aerobook.operators.scheduling",
           "aerobook.operators.graph", "aerobook.operators.integrity", "aerobook.operators.bookings",
           "aerobook.streaming.redeem", "aerobook.streaming.upsert", "aerobook.sources.layout",
           "aerobook.plans.publishing", "aerobook.plans.revenue", "aerobook.operators.upkeep",
           "aerobook.operators.connections"]


def cases():
    for mod_name in MODULES:
        mod = importlib.import_module(mod_name)
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                query = attr[:-4].lower()
                if hasattr(mod, query):
                    yield pytest.param(mod_name, query, attr, id=query)


@pytest.fixture(scope="module")
def con(sf01):
    return duck_over(sf01)


@pytest.mark.parametrize("mod_name,query,attr", list(cases()))
def test_matches_sql(spark, sf01, con, mod_name, query, attr):
    mod = importlib.import_module(mod_name)
    assert_same_bag(getattr(mod, query)(spark, sf01), con, getattr(mod, attr))


@pytest.fixture(scope="module")
def odd():
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables beside the scale folders")
    return folder


@pytest.fixture(scope="module")
def odd_con(odd):
    return duck_over(odd)


@pytest.mark.parametrize("mod_name,query,attr", list(cases()))
def test_odd_tables_match_sql(spark, odd, odd_con, mod_name, query, attr):
    """The same comparison on a copy of the tables with nulls, repeated rows and repeated keys."""
    mod = importlib.import_module(mod_name)
    assert_same_bag(getattr(mod, query)(spark, odd), odd_con, getattr(mod, attr))
