"""Run every query on sample, edge-case and empty tables, comparing it with its reference SQL where available."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql, collect_sorted_rows
from tillbook.plain_sql import get_sql_statement
from tillbook.queries import discover_queries

QUERIES = discover_queries()

# Physical plan operators that compare all pairs of rows or evaluate row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def check(query, session, data_dir: str) -> int:
    """Run a query, validate its plan and result, and return its row count."""
    result_df = query(session, data_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    return len(
        assert_matches_sql(query, result_df, data_dir)
        if get_sql_statement(query)
        else collect_sorted_rows(result_df)
    )


@pytest.fixture(scope="module")
def checks(request, spark, strained, sample_data, odd_data, empty_data):
    """Run the checks for all selected tests concurrently, since one query on small tables leaves most cores idle."""
    sample_dir = str(sample_data / "sf0.01")
    scenarios = {
        "sample": (spark, sample_dir),
        "odd": (strained, odd_data),
        "empty": (spark, empty_data),
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["tables"], case["name"]): pool.submit(
            check, QUERIES[case["name"]], *scenarios[case["tables"]]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_query(checks, tables, name):
    row_count = checks[tables, name].result()
    assert row_count or tables == "empty", "The tables give this query nothing to find."


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
