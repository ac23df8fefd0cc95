"""Tests for model quality on held-out data and for leakage of future data."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.building import (
    JULY_1,
    JULY_2,
    SMALL_DIMENSIONS,
    make_fact_row,
    create_df,
    make_landing_row,
)
from tests.comparing import run_duckdb_query, assert_same_rows, collect_sorted_rows
from tillbook.models import anomalies, dormancy, failure_risk, forecast, segments
from tillbook.schemas import AGENTS, CUSTOMERS, FACT, LANDING
from tillbook.sources.tables import read_table, read_tables


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute the area under the ROC curve."""
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(scores) - num_positives)
    )


@pytest.mark.parametrize(("size", "allowed"), [("sf0.01", 1.1), ("sf0.1", 1.0)])
def test_forecast_error_is_within_tolerance_of_seasonal_naive_baseline(
    spark, sample_data, size, allowed
):
    rows = forecast.liquidity_forecast(spark, str(sample_data / size)).collect()
    error = sum(abs(float(row.actual_payout) - row.forecast_payout) for row in rows)
    assert error < allowed * float(
        sum(abs(row.actual_payout - row.baseline_payout) for row in rows)
    )


def test_forecast_covers_all_states_and_reports_actual_payouts(spark, odd_data):
    payouts_sql = """SELECT state, transaction_date, coalesce(sum(transaction_amount) FILTER (direction = 'OUT'), 0)
              FROM fact_daily_transactions WHERE state IS NOT NULL GROUP BY ALL"""
    payouts = {row[:2]: row[2] for row in run_duckdb_query(odd_data, payouts_sql)}
    baseline_dates = {
        date(2026, 6, day): date(2026, 6, 10 + (day - 10) % 7) for day in range(17, 31)
    }
    expected = [
        (
            state,
            day,
            payouts.get((state, day), 0),
            payouts.get((state, baseline_date), 0),
        )
        for state in {state for state, _ in payouts}
        for day, baseline_date in baseline_dates.items()
    ]
    rows = collect_sorted_rows(forecast.liquidity_forecast(spark, odd_data))
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row[4] < math.inf for row in rows)


def test_forecast_ignores_rows_after_cutoff(spark, sample_data):
    fact_df = read_table(spark, str(sample_data / "sf0.01"), FACT)
    cutoff = date(2026, 6, 16)
    full_forecast, truncated_forecast = (
        collect_sorted_rows(
            forecast.forecast_payouts(df, cutoff),
            "state",
            "forecast_date",
            "forecast_payout",
        )
        for df in (fact_df, fact_df.where(F.col("transaction_date") <= cutoff))
    )
    assert_same_rows(full_forecast, truncated_forecast)


def test_forecast_uses_oldest_history(spark):
    def forecast_with_history(old_amount: int) -> float:
        amounts = [1_000] * 182 + [old_amount] * 418
        rows = [
            make_fact_row(day=JULY_1 - timedelta(days_ago), transaction_amount=amount)
            for days_ago, amount in enumerate(amounts)
        ]
        return (
            forecast.forecast_payouts(create_df(spark, FACT, rows), JULY_1)
            .first()
            .forecast_payout
        )

    assert forecast_with_history(1_000) == pytest.approx(1_000)
    assert forecast_with_history(900_000) > 2_000


def test_failure_model_fits_separate_effects_for_rare_transaction_types(spark):
    statuses = dict.fromkeys(range(12), ["SUCCESS", "FAILED"] * 20) | {
        12: ["FAILED"] * 30,
        13: ["SUCCESS"] * 30,
    }
    rows = [
        make_landing_row(txntypecode=code, status=status)
        for code in statuses
        for status in statuses[code]
    ]
    rows += [
        make_landing_row(str(code), JULY_2, txntypecode=code)
        for code in (11, 12, 13, 14)
    ]
    scored_rows = collect_sorted_rows(
        failure_risk.score_attempts(create_df(spark, LANDING, rows), JULY_1),
        "txid",
        "failure_probability",
    )
    assert [probability for _, probability in scored_rows] == pytest.approx(
        [1 / 2, 6 / 7, 1 / 7, 1 / 2], abs=0.01
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_failure_model_meets_auc_and_calibration_thresholds(spark, sample_data, size):
    scored_pdf = (
        failure_risk.failure_risk_model(spark, str(sample_data / size))
        .toArrow()
        .to_pandas()
    )
    assert compute_roc_auc(scored_pdf.failed, scored_pdf.failure_probability) >= 0.62
    assert scored_pdf.failure_probability.mean() == pytest.approx(
        scored_pdf.failed.mean(), abs=0.05
    )


def test_all_held_out_attempts_are_scored_without_label_leakage(spark, odd_data):
    landing_df = read_table(spark, odd_data, LANDING)
    cutoff = date(2026, 7, 24)
    is_held_out = (F.col("batch_date") > cutoff) & F.col("status").isin(
        "SUCCESS", "FAILED"
    )
    relabeled_df = landing_df.withColumn(
        "status", F.when(is_held_out, "FAILED").otherwise(F.col("status"))
    )
    original_scores, relabeled_scores = (
        collect_sorted_rows(failure_risk.score_attempts(df, cutoff).drop("failed"))
        for df in (landing_df, relabeled_df)
    )
    assert_same_rows(original_scores, relabeled_scores)
    assert (
        len(original_scores)
        == landing_df.where(is_held_out & (F.col("terminalid") != "")).count()
    )
    assert all(0 <= row[-1] <= 1 for row in original_scores)


def test_dormancy_model_meets_auc_threshold(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    scored_df = dormancy.dormancy_risk_model(spark, data_dir)
    monthly_activity_sql = """
        SELECT terminal_id, count_if(month(transaction_date) = 5) AS may, count_if(month(transaction_date) = 6) = 0
        FROM fact_daily_transactions WHERE terminal_id IS NOT NULL GROUP BY 1 HAVING may > 0"""
    assert_same_rows(
        collect_sorted_rows(scored_df.drop("dormancy_probability")),
        run_duckdb_query(data_dir, monthly_activity_sql),
    )
    scored_pdf = scored_df.toArrow().to_pandas()
    assert (
        compute_roc_auc(scored_pdf.went_dormant, scored_pdf.dormancy_probability)
        >= 0.68
    )


def test_dormancy_scores_ignore_rows_after_cutoff(spark, sample_data, odd_data):
    fact_df = read_table(spark, str(sample_data / "sf0.01"), FACT).unionByName(
        read_table(spark, odd_data, FACT)
    )
    full_scores, truncated_scores = (
        collect_sorted_rows(
            dormancy.score_terminals(df, date(2026, 5, 1)),
            "terminal_id",
            "dormancy_probability",
        )
        for df in (fact_df, fact_df.where("transaction_date <= '2026-05-31'"))
    )
    assert_same_rows(full_scores, truncated_scores)
    assert all(0 <= probability <= 1 for _, probability in full_scores)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_assign_terminals_to_nearest_centroid(
    spark, sample_data, size
):
    terminals_pdf = (
        segments.agent_segments(spark, str(sample_data / size)).toArrow().to_pandas()
    )
    features = terminals_pdf[segments.FEATURE_COLUMNS].to_numpy()
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [
            scaled_features[terminals_pdf.segment == segment].mean(axis=0)
            for segment in range(4)
        ]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert sorted(terminals_pdf.segment.unique()) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == terminals_pdf.segment).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(scaled_features)), terminals_pdf.segment].sum()
        <= 0.5 * (scaled_features**2).sum()
    )


def test_segment_features_match_duckdb(spark, odd_data):
    features_sql = """
        SELECT terminal_id, ln(count(*)), ln(avg(transaction_amount)), count(*) FILTER (direction = 'OUT') / count(*)
        FROM fact_daily_transactions WHERE terminal_id IS NOT NULL AND transaction_amount > 0
        GROUP BY 1 HAVING count(*) >= 10"""
    assert_same_rows(
        collect_sorted_rows(segments.agent_segments(spark, odd_data).drop("segment")),
        run_duckdb_query(odd_data, features_sql),
    )


@pytest.mark.parametrize(
    ("sizes", "used"),
    [([10, 10], 1), ([10, 10, 11, 12, 40], 4), ([10] * 20 + [11, 12, 13, 14], 4)],
)
def test_segment_count_matches_distinct_feature_vectors_up_to_k(spark, sizes, used):
    fact_rows = [
        make_fact_row(terminal_id=str(index))
        for index, size in enumerate(sizes)
        for _ in range(size)
    ]
    assert (
        segments.segment_terminals(create_df(spark, FACT, fact_rows))
        .select("segment")
        .distinct()
        .count()
        == used
    )


def test_anomaly_scores_detect_injected_outliers(spark, sample_data):
    fact_df, agents_df, customers_df = read_tables(
        spark, str(sample_data / "sf0.01"), FACT, AGENTS, CUSTOMERS
    )
    # Inject synthetic fraud by multiplying about 1% of the payment amounts by 50.
    is_injected = (F.pmod(F.xxhash64("transaction_id"), 100) == 0).alias("planted")
    inflated_df = fact_df.withColumn(
        "transaction_amount",
        F.col("transaction_amount") * F.when(is_injected, 50).otherwise(1),
    )
    scored_df = anomalies.score_transactions(
        inflated_df, agents_df, customers_df
    ).select(is_injected, "anomaly_score")
    scored_pdf = scored_df.toArrow().to_pandas()
    assert compute_roc_auc(scored_pdf.planted, scored_pdf.anomaly_score) >= 0.9


def test_amount_is_flagged_only_when_anomalous_for_its_terminal_and_customer(spark):
    low_amount_rows = [
        make_fact_row("usual", transaction_amount=900 + offset) for offset in range(200)
    ]
    high_amount_rows = [
        make_fact_row(
            "usual",
            terminal_id="TERM-6002",
            customer_phone="0666",
            transaction_amount=90_000,
        )
    ] * 200
    fact_df = create_df(
        spark,
        FACT,
        [
            *low_amount_rows,
            *high_amount_rows,
            make_fact_row("odd", transaction_amount=90_000),
        ],
    )
    dimension_dfs = [
        create_df(spark, table, SMALL_DIMENSIONS[table])
        for table in (AGENTS, CUSTOMERS)
    ]
    assert collect_sorted_rows(
        anomalies.score_transactions(fact_df, *dimension_dfs).where("review"),
        "transaction_id",
    ) == [("odd",)]


def test_each_edge_case_transaction_gets_one_finite_score(spark, odd_data):
    scored_df = anomalies.transaction_anomaly_scores(spark, odd_data)
    assert collect_sorted_rows(
        scored_df, *anomalies.OUTPUT_COLUMNS
    ) == collect_sorted_rows(
        read_table(spark, odd_data, FACT), *anomalies.OUTPUT_COLUMNS
    )
    assert all(
        0 <= score < math.inf
        for (score,) in collect_sorted_rows(scored_df, "anomaly_score")
    )
