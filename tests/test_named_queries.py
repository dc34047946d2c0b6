"""Test every named query on degenerate input and against its reference SQL, if it has any."""

import importlib
import importlib.util
from functools import partial

import pytest

from tallyforge.plans.catalog import get_named_queries
from tallyforge.runtime import run_concurrently
from tests.support import assert_matches_sql

QUERIES = get_named_queries()


def get_reference_sql(name):
    module = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), name.upper(), None)


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]

EMPTY_INPUT_RESULTS = {
    "glm_regression": [(0, None, None, None, None, None, None)],
    "price_models_job": [
        (model, 0, 0, 0, None, None) for model in ("linear", "glm", "tree")
    ],
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, name, small_dir, awkward_dir, empty_dir):
    def check_dataset(data_dir):
        try:
            assert_matches_sql(
                QUERIES[name](spark, data_dir), get_reference_sql(name), data_dir
            )
        except Exception as error:
            error.add_note(f"on the tables in {data_dir}")
            raise

    # Small queries are latency-bound, so check the three datasets concurrently.
    folders = (small_dir, awkward_dir, empty_dir)
    run_concurrently(spark, *(partial(check_dataset, folder) for folder in folders))


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_preserves_schema_on_empty_input(
    spark, name, awkward_result, empty_dir
):
    result = QUERIES[name](spark, empty_dir)
    assert [tuple(row) for row in result.collect()] == EMPTY_INPUT_RESULTS.get(name, [])
    assert awkward_result(name).collect()
    assert result.dtypes == awkward_result(name).dtypes
