"""Check that every query with reference SQL returns the same columns, types and rows as that SQL."""

import importlib
import inspect

import pytest

from tests.compare import assert_matches_sql


def find_queries_with_sql():
    for module_name in ("pages", "searches", "ingest", "places", "reports", "streams"):
        module = importlib.import_module(f"jobatlas.queries.{module_name}")
        statements = vars(
            importlib.import_module(f"jobatlas.queries.{module_name}_sql")
        )
        for name, query in inspect.getmembers(module, inspect.isfunction):
            if name.upper() in statements:
                yield pytest.param(query, statements[name.upper()], id=name)


@pytest.mark.parametrize("query, sql", list(find_queries_with_sql()))
def test_matches_sql_on_sample_tables(spark, dirty_dir, query, sql):
    assert_matches_sql(query(spark, dirty_dir), sql, dirty_dir)


@pytest.mark.parametrize("query, sql", list(find_queries_with_sql()))
def test_matches_sql_on_adversarial_tables_with_hot_keys(
    spark, hostile_dir, hot_keys, query, sql
):
    assert_matches_sql(query(spark, hostile_dir), sql, hostile_dir)
