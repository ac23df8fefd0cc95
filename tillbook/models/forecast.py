"""Forecast each state's daily cash payout for delivery planning.

The payout is modelled as the state's level times a seasonal index. The index is estimated from payout counts,
which are far less noisy than total amounts, and has three components: a network-wide weekday effect, a per-state
weekday effect (market days), and the phase of the month. Medians are robust to missing or duplicated daily data
and minimise absolute error. Training uses every date with data, with no lookback limit. After one scan of the
fact table, all processing is at the state and date grain.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.operators.calendars import (
    date_range,
    get_distinct_dates,
    explode_dates,
    date_partition_filter,
)
from tillbook.operators.checkpoints import checkpoint_df
from tillbook.plans.liquidity import compute_daily_payouts, fill_missing_dates
from tillbook.schemas import FACT
from tillbook.sources.tables import read_table

DAYS_PER_PHASE, PHASES = 5, 6
# Prior strength: a state's weekday needs about this many payouts to get the same weight as the network-wide pattern.
PRIOR_PAYOUTS = 30


def forecast_payouts(
    fact: DataFrame, cutoff_date: date, horizon_days: int = 14
) -> DataFrame:
    """Forecast payouts after ``cutoff_date``, alongside actuals and a weekly seasonal naive baseline."""
    date_col = F.col("transaction_date")
    payouts = checkpoint_df(
        compute_daily_payouts(
            fact.filter(date_col <= cutoff_date + timedelta(horizon_days))
        )
    )
    training_df = payouts.filter(date_col <= cutoff_date)
    training_dates = get_distinct_dates(training_df, date_col)
    baseline_and_forecast_dates = date_range(
        cutoff_date - timedelta(6), cutoff_date + timedelta(horizon_days)
    )
    dates = explode_dates(sorted({*training_dates, *baseline_and_forecast_dates}))

    def mask_to_training_dates(column: str) -> Column:
        return F.when(
            date_partition_filter("transaction_date", training_dates),
            F.col(column).cast("double"),
        )

    last_week_payout = F.when(
        date_col.between(cutoff_date - timedelta(6), cutoff_date), F.col("cash_out")
    )
    level = F.median(F.try_divide(mask_to_training_dates("cash_out"), "index")).over(
        Window.partitionBy("state")
    )
    return (
        _with_seasonal_index(
            fill_missing_dates(payouts, training_df, dates),
            mask_to_training_dates("payouts"),
        )
        .select(
            "state",
            date_col.alias("forecast_date"),
            F.col("cash_out").alias("actual_payout"),
            F.max(last_week_payout)
            .over(Window.partitionBy("state", "weekday"))
            .alias("baseline_payout"),
            F.greatest(level * F.col("index"), F.lit(0.0)).alias("forecast_payout"),
        )
        .filter(F.col("forecast_date") > cutoff_date)
    )


def _with_seasonal_index(daily_df: DataFrame, payout_count: Column) -> DataFrame:
    """Add ``index``, the expected relative payout count, estimated from dates where ``payout_count`` is not null."""
    phase = F.least(
        F.floor((F.dayofmonth("transaction_date") - 1) / DAYS_PER_PHASE),
        F.lit(PHASES - 1),
    )
    by_state = Window.partitionBy("state")
    by_state_weekday = Window.partitionBy("state", "weekday")
    state_share = F.try_divide(
        F.sum(payout_count).over(by_state), F.sum("network").over(by_state)
    )
    expected = state_share * F.sum("network").over(by_state_weekday)
    market_day_factor = (F.sum(payout_count).over(by_state_weekday) + PRIOR_PAYOUTS) / (
        expected + PRIOR_PAYOUTS
    )
    return (
        daily_df.withColumn("weekday", F.dayofweek("transaction_date"))
        .withColumn(
            "network", F.sum(payout_count).over(Window.partitionBy("transaction_date"))
        )
        .withColumn("week", F.median("network").over(Window.partitionBy("weekday")))
        .withColumn(
            "month",
            F.median(F.try_divide("network", "week")).over(Window.partitionBy(phase)),
        )
        .withColumn(
            "index", F.col("week") * market_day_factor * F.coalesce("month", F.lit(1.0))
        )
    )


def liquidity_forecast(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2026, 6, 16)
) -> DataFrame:
    """Forecast each state's payouts for the two weeks after ``cutoff_date``, training on data up to that date."""
    return forecast_payouts(read_table(spark, data_dir, FACT), cutoff_date)
