"""Check that every query with a SQL equivalent returns the same rows in Spark and DuckDB.

The Spark plan must also contain no cross joins or row-at-a-time Python UDFs.
"""

import importlib
import pkgutil
import re

import pytest

from matinee import plans
from tests.compare import assert_same_table, connect


def discover_sql_queries():
    for module in pkgutil.iter_modules(plans.__path__, "matinee.plans."):
        if module.name.endswith("_sql"):
            query_module = importlib.import_module(module.name.removesuffix("_sql"))
            for name, sql in vars(importlib.import_module(module.name)).items():
                if name.isupper() and callable(
                    query := getattr(query_module, name.lower(), None)
                ):
                    yield pytest.param(query, sql, id=name.lower())


@pytest.mark.parametrize("query, sql", list(discover_sql_queries()))
def test_query_matches_reference_sql(spark, data_dir, query, sql, capsys):
    expected = connect(data_dir).sql(sql).to_arrow_table()
    assert len(expected) > 0
    result_df = query(spark, data_dir)
    assert_same_table(result_df.toArrow(), expected)
    result_df.explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", capsys.readouterr().out
    )
