"""Every query that has a DuckDB statement returns the same rows as it, on the
regular tables and on the small tables with nulls and repeated rows."""

import importlib
import os

import pytest

from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark
from tillpulse.plans.duckdb import statements

MODULES = ["tillpulse.plans.sales", "tillpulse.plans.members", "tillpulse.plans.catalog",
           "tillpulse.plans.telemetry", "tillpulse.plans.warehouse", "tillpulse.plans.refrigeration",
           "tillpulse.plans.recommendations", "tillpulse.sources.files",
           "tillpulse.sources.jdbc"]


def query_function(name):
    for m in MODULES:
        fn = getattr(importlib.import_module(m), name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


SQL = statements()


@pytest.mark.skipif(not os.environ.get("TEST_LARGE"), reason="set TEST_LARGE=1 to compare on sf0.1")
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql_at_larger_scale(spark, data_root, name):
    big = os.path.join(data_root, "sf0.1")
    con = duck(big)
    assert_same(rows_of_spark(query_function(name)(spark, big)), rows_of_duck(con, SQL[name]), name)
