"""Check that each query with reference SQL returns the same columns and rows as DuckDB."""

import pytest

from breedlens.queries import (
    dataset,
    evaluation,
    history,
    paths,
    review,
    scoring,
    training_data,
)
from tests.comparing import assert_matches_sql

QUERY_SQL_CASES = [
    pytest.param(query, vars(module)[f"{name.upper()}_SQL"], id=name)
    for module in (dataset, evaluation, history, paths, review, scoring, training_data)
    for name, query in vars(module).items()
    if callable(query) and f"{name.upper()}_SQL" in vars(module)
]


@pytest.mark.parametrize("data_dir", ["small", "awkward", "empty"], indirect=True)
@pytest.mark.parametrize(("query", "sql"), QUERY_SQL_CASES)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
