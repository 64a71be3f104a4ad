"""Compare every query that has a SQL equivalent against its reference SQL."""

from importlib import import_module

import pytest

from tests.comparing import assert_matches_sql


def discover_query_sql_pairs():
    """Pair each query with the constant of the same name in the corresponding SQL module."""
    for module_name in (
        "bronze",
        "silver",
        "gold",
        "versions",
        "audits",
        "reports",
        "models",
    ):
        query_module = import_module(f"smeltery.queries.{module_name}")
        sql_module = import_module(f"smeltery.queries.{module_name}_sql")
        for name, query in vars(query_module).items():
            if getattr(query, "__module__", None) == query_module.__name__ and hasattr(
                sql_module, name.upper()
            ):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.mark.parametrize(("query", "sql"), list(discover_query_sql_pairs()))
def test_query_matches_reference_sql(spark, on_every_archive, query, sql):
    on_every_archive(
        lambda data_dir: assert_matches_sql(query(spark, data_dir), sql, data_dir)
    )
