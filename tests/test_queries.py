"""Compare each deterministic catalog query with an independent reference implementation."""

import pytest

from tallyhouse.plans.catalog import QUERIES, SQL_FOLDER
from tests import brute_force
from tests.support import assert_same_rows

QUERIES_WITH_SQL_REFERENCE = [
    name for name in QUERIES if (SQL_FOLDER / f"{name}.sql").exists()
]
QUERIES_WITH_PYTHON_REFERENCE = [name for name in QUERIES if hasattr(brute_force, name)]


@pytest.mark.parametrize("name", QUERIES_WITH_PYTHON_REFERENCE)
def test_query_matches_brute_force(spark, any_data, name):
    expected = list(getattr(brute_force, name)(any_data))
    assert_same_rows(QUERIES[name](spark, any_data), expected, tolerance=1e-7)
