"""Test the operators against brute-force results, with and without skewed keys."""

import random
import statistics
from collections import defaultdict
from datetime import date
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, in_order, collect_sorted_rows
from tillbook.operators.calendars import add_months
from tillbook.operators.components import connected_components
from tillbook.operators.lookups import skew_safe_join, deduplicate_by_lowest_id
from tillbook.operators.neighbours import Outlinks
from tillbook.operators.ordered import (
    compute_exact_medians,
    with_running_totals,
    with_previous_row,
    with_ranks,
)
from tillbook.operators.survivors import first_per_key, flag_first_per_key

RNG = random.Random(3)
# One large group with many ties, one of identical rows, one with a null key, and several small ones.
ROWS = [("large", RNG.randrange(-5, 30)) for _ in range(300)] + [("copies", 7)] * 100
ROWS += [(None, RNG.randrange(5)) for _ in range(20)] + [
    (f"small{n % 9}", RNG.randrange(4)) for n in range(25)
]
RNG.shuffle(ROWS)


def group_sorted_values(rows: list[tuple]) -> dict:
    """Return the sorted values for each key, with nulls last."""
    groups = defaultdict(list)
    for key, value in in_order(rows):
        groups[key].append(value)
    return groups


@pytest.fixture(params=["spark", "strained"])
def session(request):
    return request.getfixturevalue(request.param)


def table(session, rows: list[tuple]):
    return session.createDataFrame(rows, "key string, value bigint")


def test_running_totals(session):
    totals = {"line": F.lit(1), "total": F.col("value")}
    result_df = with_running_totals(
        table(session, ROWS), ["key"], [F.col("value")], totals
    )
    expected = [
        (key, value, line, total)
        for key, values in group_sorted_values(ROWS).items()
        for line, (value, total) in enumerate(
            zip(values, accumulate(values), strict=True), 1
        )
    ]
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_with_previous_row(session):
    result_df = with_previous_row(table(session, ROWS), ["key"], ["value"], "previous")
    expected = [
        (key, value, previous)
        for key, values in group_sorted_values(ROWS).items()
        for previous, value in pairwise([None, *values])
    ]
    assert_same_rows(
        collect_sorted_rows(
            result_df.selectExpr("key", "value", "previous.value AS before")
        ),
        expected,
    )


def test_ranks_per_key(session):
    df = table(session, ROWS).withColumn("opposite", -F.col("value"))
    result_df = with_ranks(
        df, ["key"], {"from_top": "value", "from_bottom": "opposite"}
    )
    expected = [
        (
            key,
            value,
            1 + sum(other > value for other in values),
            1 + sum(other < value for other in values),
        )
        for key, values in group_sorted_values(ROWS).items()
        for value in values
    ]
    assert_same_rows(
        collect_sorted_rows(result_df, "key", "value", "from_top", "from_bottom"),
        expected,
    )


def test_global_ranks(session):
    result_df = with_ranks(
        table(session, ROWS), [], {"place": "value"}, descending=False
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        [
            (key, value, 1 + sum(other < value for _, other in ROWS))
            for key, value in ROWS
        ],
    )


def test_exact_medians(session):
    frequencies_df = (
        table(session, [*ROWS, ("large", None)]).groupBy("key", "value").count()
    )
    expected = [
        (key, float(statistics.median(values)))
        for key, values in group_sorted_values(ROWS).items()
    ]
    assert_same_rows(
        collect_sorted_rows(
            compute_exact_medians(frequencies_df, ["key"], "value", "count", "median")
        ),
        expected,
    )


def test_first_per_key_sorts_nulls_last(session):
    rows = [*ROWS, ("large", None), ("blank", None)]
    result_df = first_per_key(
        table(session, rows), ["key"], ["value"], copies=F.count("*")
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        [
            (key, values[0], len(values))
            for key, values in group_sorted_values(rows).items()
        ],
    )


def test_flag_first_per_key_keeps_all_rows_and_flags_one_per_key(session):
    rows = [*ROWS, ("large", None), ("blank", None)]
    result_df = flag_first_per_key(
        table(session, rows), ["key"], ["value"], "first", among=F.col("value") > 1
    )
    eligible = group_sorted_values(
        [(key, value) for key, value in rows if key and value is not None and value > 1]
    )
    assert_same_rows(collect_sorted_rows(result_df, "key", "value"), rows)
    assert_same_rows(
        collect_sorted_rows(result_df.filter("first"), "key", "value"),
        [(key, eligible[key][0]) for key in eligible],
    )


def test_lookup_uses_lowest_id_and_never_matches_null_keys(session):
    owners_df = session.createDataFrame(
        [("a", 2, "late"), ("a", 1, None), (None, 3, "nobody")], ["key", "id", "name"]
    )
    lookup_df = deduplicate_by_lowest_id(owners_df, ["key"], "id", "name")
    result_df = skew_safe_join(
        table(session, [("a", 1), ("b", 2), (None, 3)]), lookup_df, ["key"]
    )
    assert collect_sorted_rows(result_df) == [
        ("a", 1, 1, None),
        ("b", 2, None, None),
        (None, 3, None, None),
    ]


def test_outlinks_propagate_values_along_every_edge(session):
    edges = sorted({row for row in ROWS if row[0]})
    values_df = session.createDataFrame(
        [(key, len(key)) for key in group_sorted_values(edges)], "key string, size int"
    )
    with Outlinks(table(session, edges), "key", "value") as outlinks:
        assert_same_rows(
            collect_sorted_rows(outlinks.send(values_df)),
            [(target, len(source)) for source, target in edges],
        )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(5).sample(range(100), 100)
    star = [(199, leaf) for leaf in range(100, 199)]
    edges = [*pairwise(chain), *star, (200, 201), (201, 202), (202, 200), (300, 300)]
    result_df = connected_components(spark.createDataFrame(edges, "one int, other int"))
    assert collect_sorted_rows(result_df) == [
        (node, node // 100 * 100) for node in range(203)
    ]


@pytest.mark.parametrize(
    ("day", "months", "expected"),
    [
        (date(2026, 5, 31), -3, date(2026, 2, 28)),
        (date(2026, 1, 15), -1, date(2025, 12, 15)),
        (date(2027, 12, 31), 2, date(2028, 2, 29)),
    ],
)
def test_add_months(day, months, expected):
    assert add_months(day, months) == expected
