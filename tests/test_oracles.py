"""Every query with a plain-SQL statement of its result agrees with DuckDB, on the scaled and the odd tables."""

import os

import pytest

from tests.compare import assert_same
from transitflow.plans import queries as q
from transitflow.plans.sql import result_statements

SQL = result_statements()


def _query(name):
    return getattr(q, f"{name}_query")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, name, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = _query(name)(spark, root)
    assert_same(df, root, SQL[name])
