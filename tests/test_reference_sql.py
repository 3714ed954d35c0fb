"""Every batch query equals its DuckDB reference statement at sf0.01."""

import pytest

from streamgrid.plans import batch, published
from streamgrid.plans.reference_sql import BY_QUERY

from compare import assert_same_rows, duckdb_result


def query_function(name):
    return getattr(batch, name, None) or getattr(published, name)


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_query_matches_reference_sql(spark, sf01, name):
    actual = query_function(name)(spark, sf01)
    expected = duckdb_result(sf01, BY_QUERY[name])
    assert_same_rows(actual, expected)
