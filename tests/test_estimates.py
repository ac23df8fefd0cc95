"""Tests comparing sketch estimates with exact results, and risk diffusion with a brute-force implementation."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import fmean

import pytest

from tests.comparing import run_duckdb_query, assert_same_rows, collect_sorted_rows
from tests.odd_tables import odd_tables
from tillbook.plans.risk import terminal_risk_spread
from tillbook.plans.sketches import (
    QUANTILES,
    approx_amount_quantiles,
    approx_heavy_hitters,
)
from tillbook.schemas import FACT

MONTHLY_FACT_SQL = "(SELECT *, date_trunc('month', transaction_date)::DATE AS month FROM fact_daily_transactions)"


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, sample_data, odd_data) -> str:
    return odd_data if request.param == "odd" else str(sample_data / "sf0.1")


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    exact_sql = f"""
        SELECT month, transaction_name, list_sort(list(transaction_amount))
        FROM {MONTHLY_FACT_SQL} WHERE transaction_amount > 0 GROUP BY ALL"""
    amounts_by_group = {
        row[:2]: row[2] for row in run_duckdb_query(data_dir, exact_sql)
    }
    for month, name, count, min_amount, max_amount, *estimates in collect_sorted_rows(
        approx_amount_quantiles(spark, data_dir)
    ):
        amounts = amounts_by_group.pop((month, name))
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for quantile, estimate in zip(QUANTILES.values(), estimates, strict=True):
            assert estimate in amounts
            assert bisect_left(amounts, estimate) <= (quantile + 0.001) * count + 1
            assert bisect_right(amounts, estimate) >= (quantile - 0.001) * count - 1
    assert not amounts_by_group


def test_heavy_hitters_include_frequent_values_and_exclude_rare_values(spark, data_dir):
    exact_sql = r"""
        SELECT batch_date, kind, value, day_rows, count(*) FROM (
            SELECT batch_date, count(*) OVER (PARTITION BY batch_date) AS day_rows,
                unnest(['terminal', 'phone']) AS kind,
                unnest([terminalid, regexp_replace(custphone, '\.0$', '')]) AS value
            FROM landing_transactions
        ) WHERE value <> '' GROUP BY ALL"""
    exact_counts = {row[:4]: row[4] for row in run_duckdb_query(data_dir, exact_sql)}
    estimates = {
        row[:4]: row[4]
        for row in collect_sorted_rows(approx_heavy_hitters(spark, data_dir))
    }
    assert estimates.keys() >= {
        key for key, count in exact_counts.items() if count >= 0.01 * key[3]
    }
    for key, estimate in estimates.items():
        assert abs(estimate - exact_counts[key]) <= 0.005 * key[3] <= exact_counts[key]


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_risk_diffusion_matches_brute_force(request, session, odd_data):
    risk_flags = defaultdict(list)
    phones_by_terminal = defaultdict(set)
    terminals_by_phone = defaultdict(set)
    for row in odd_tables()[FACT]:
        terminal, phone = row["terminal_id"], row["customer_phone"]
        if None not in (terminal, phone):
            risk_flags[terminal].append(row["kyc_status"] != "APPROVED")
            phones_by_terminal[terminal].add(phone)
            terminals_by_phone[phone].add(terminal)
    scores = base_scores = {
        terminal: fmean(flags) for terminal, flags in risk_flags.items()
    }
    for _ in range(10):
        phone_scores = {
            phone: fmean(map(scores.get, terminals))
            for phone, terminals in terminals_by_phone.items()
        }
        scores = {
            terminal_id: 0.15 * base_scores[terminal_id]
            + 0.85 * fmean(map(phone_scores.get, phones))
            for terminal_id, phones in phones_by_terminal.items()
        }

    result_df = terminal_risk_spread(request.getfixturevalue(session), odd_data)
    assert_same_rows(
        collect_sorted_rows(result_df),
        [
            (
                terminal_id,
                len(phones_by_terminal[terminal_id]),
                base_scores[terminal_id],
                scores[terminal_id],
            )
            for terminal_id in base_scores
        ],
    )
