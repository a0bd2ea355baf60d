"""Check that every query with a SQL definition returns the same rows as that definition."""

import pytest

from tests.comparing import (
    assert_same_rows,
    parametrize_folders,
    get_physical_plan,
    run_sql,
)
from tripmart.definitions import load_definition, has_definition
from tripmart.queries import QUERIES

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@parametrize_folders("awkward", "sf0.001")
@pytest.mark.parametrize("name", [name for name in QUERIES if has_definition(name)])
def test_query_matches_sql_definition(spark, name, folder, written_plans):
    result_df = QUERIES[name](spark, folder)
    assert_same_rows(result_df, run_sql(load_definition(name), folder))
    plan = "\n".join([*written_plans, get_physical_plan(result_df)])
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
