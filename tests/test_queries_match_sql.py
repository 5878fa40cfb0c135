"""Test that every query with reference SQL matches the result of running that SQL in DuckDB."""

import pytest

from tests.support import assert_matches_sql, assert_scalable_plan
from txlens.queries import datasets, evaluation, learning, review, spend, streams

SQL_QUERY_CASES = [
    pytest.param(
        getattr(module, name.removesuffix("_SQL").lower()),
        sql,
        id=name.removesuffix("_SQL").lower(),
    )
    for module in (spend, datasets, evaluation, review, learning, streams)
    for name, sql in vars(module).items()
    if name.endswith("_SQL")
]


@pytest.mark.parametrize("query, sql", SQL_QUERY_CASES)
@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir"])
def test_query_matches_reference_sql(spark, request, tables, query, sql):
    data_dir = request.getfixturevalue(tables)
    result = query(spark, data_dir)
    assert_matches_sql(result, data_dir, sql)
    assert_scalable_plan(result)
