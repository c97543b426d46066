"""Check that every query with reference SQL returns the same rows as that SQL."""

import importlib
import pkgutil

import pytest

from chipledger import queries
from tests.support.frames import assert_matches_sql


def discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        members = vars(importlib.import_module(module_info.name))
        for name, sql in members.items():
            if name.endswith("_SQL") and not name.startswith("_"):
                query_name = name.removesuffix("_SQL").lower()
                yield pytest.param(members[query_name], sql, id=query_name)


@pytest.mark.parametrize(("query", "sql"), list(discover_queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
