"""Liquidity reports: cash demand, float requirements, budget allocation and rebalancing.

Except for terminal float, everything operates on totals per date and location cluster. Window partition
sizes are therefore bounded by the number of dates or clusters, not by transaction volume.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.clock import has_fractional_seconds, timestamp_matches_date
from tillbook.functions.money import amount_for_direction, amount_or_zero, payout, total
from tillbook.operators.calendars import get_date_bounds, explode_date_range
from tillbook.operators.checkpoints import checkpoint_df
from tillbook.operators.ordered import with_running_totals
from tillbook.schemas import FACT
from tillbook.sources.tables import read_table

CLUSTER_KEY = ["state", "location_cluster"]
NIGHTLY_BUDGET = 100_000_000


def cash_total_aggs() -> list[Column]:
    """Return aggregate expressions for the transaction count, total cash out and total cash in."""
    return [
        F.count("*").alias("txn_count"),
        total(amount_for_direction("OUT")).alias("cash_out"),
        total(amount_for_direction("IN")).alias("cash_in"),
    ]


def cash_rollup_aggs() -> list[Column]:
    """Return aggregate expressions that roll ``cash_total_aggs`` results up to a coarser grain."""
    return [
        F.sum("txn_count").alias("txn_count"),
        *[total(name).alias(name) for name in ("cash_out", "cash_in")],
    ]


def aggregate_cash_by_cluster(fact: DataFrame) -> DataFrame:
    """Aggregate daily cash flows per cluster. Clusters with the same name in different states stay separate."""
    return _with_net_payout(
        fact.groupBy("transaction_date", *CLUSTER_KEY).agg(*cash_total_aggs())
    )


def aggregate_cash_by_state_and_cluster(fact: DataFrame) -> DataFrame:
    """Return daily cash flows at both levels. States are rolled up from clusters, so the fact table is read once."""
    keys = ["transaction_date", *CLUSTER_KEY]
    level = (
        F.when(F.grouping("location_cluster") == 1, "state")
        .otherwise("cluster")
        .alias("level")
    )
    rollup = (
        aggregate_cash_by_cluster(fact)
        .groupingSets([keys, keys[:2]], *keys)
        .agg(level, *cash_rollup_aggs())
    )
    return _with_net_payout(
        rollup.select("level", *keys, "txn_count", "cash_out", "cash_in")
    )


def compute_required_floats(fact: DataFrame) -> DataFrame:
    """Compute the opening cash each terminal needed each day, which is the peak of its running net payout.

    Payments with the same timestamp are netted first. A day has only 86,400 whole seconds, so regardless of
    a terminal's volume, only timestamps with fractional seconds can skew its daily partition.
    """
    daily_keys = ["terminal_id", "transaction_date"]
    event_time = F.col("transaction_timestamp")
    is_cash_movement = (F.col("transaction_amount") > 0) & F.col("direction").isin(
        "OUT", "IN"
    )
    per_timestamp = (
        fact.filter(
            F.col("terminal_id").isNotNull()
            & is_cash_movement
            & timestamp_matches_date()
        )
        .groupBy(*daily_keys, event_time)
        .agg(F.count("*").alias("txn_count"), F.sum(payout()).alias("payout"))
    )
    min_balance = F.min(
        F.struct((-F.col("drawdown")).alias("cash"), event_time.alias("at"))
    )
    return (
        with_running_totals(
            per_timestamp,
            daily_keys,
            [event_time],
            {"drawdown": F.col("payout")},
            made_from=fact.filter(has_fractional_seconds(event_time)),
        )
        .groupBy(*daily_keys)
        .agg(
            F.sum("txn_count").alias("txn_count"),
            amount_or_zero(F.when(min_balance["cash"] < 0, -min_balance["cash"])).alias(
                "required_float"
            ),
            F.when(min_balance["cash"] < 0, min_balance["at"]).alias("peak_at"),
            total("payout").alias("net_payout"),
        )
    )


def allocate_budget(
    fact: DataFrame, budget: int = NIGHTLY_BUDGET, lookback_days: int = 7
) -> DataFrame:
    """Allocate each night's budget in proportion to the clusters' net payouts over the last ``lookback_days`` days.

    Rounding uses the largest remainder method in integer arithmetic, so allocations sum exactly to the budget.
    """
    cluster_cash = checkpoint_df(aggregate_cash_by_cluster(fact))
    _, last_date = get_date_bounds(cluster_cash, "transaction_date")
    allocation_dates = F.sequence(
        "transaction_date",
        F.least(F.date_add("transaction_date", lookback_days - 1), F.lit(last_date)),
    )
    date_window = Window.partitionBy("allocation_date")
    remainder_rank = F.row_number().over(
        date_window.orderBy(F.desc("remainder"), *CLUSTER_KEY)
    )
    should_round_up = remainder_rank <= budget - F.sum("whole_units").over(date_window)
    return (
        cluster_cash.dropna(subset=CLUSTER_KEY)
        .withColumn("allocation_date", F.explode(allocation_dates))
        .groupBy("allocation_date", *CLUSTER_KEY)
        .agg(total("net_payout").alias("need"))
        .filter("need > 0")
        .withColumn("cents", (F.col("need") * 100).cast("decimal(38,0)"))
        .withColumns(
            {
                "claim": F.col("cents") * budget,
                "all_cents": F.sum("cents").over(date_window),
            }
        )
        .selectExpr(
            "*", "claim div all_cents AS whole_units", "claim % all_cents AS remainder"
        )
        .withColumn("allocation", F.col("whole_units") + should_round_up.cast("int"))
        .select("allocation_date", *CLUSTER_KEY, "need", "allocation")
    )


def plan_transfers(fact: DataFrame) -> DataFrame:
    """Plan nightly transfers within each state, from the largest surpluses to the largest shortfalls.

    Surpluses and shortfalls each get a cumulative sum, and the two are merged into one sorted list of
    boundaries. Each interval between consecutive boundaries is one transfer, which avoids a cross join of
    surplus and shortfall clusters. The treasury covers any remaining shortfall (null ``from_cluster``).
    """
    daily_keys = ["transaction_date", "state"]
    has_shortfall = F.col("net_payout") > 0
    cluster = F.col("location_cluster")
    amount_window = Window.partitionBy(*daily_keys).orderBy(
        F.abs("net_payout").desc(), cluster
    )
    cumulative_sums = [
        F.sum(F.when(condition, F.abs("net_payout"))).over(amount_window)
        for condition in (has_shortfall, ~has_shortfall)
    ]
    boundary_window = Window.partitionBy(*daily_keys).orderBy(F.desc("end"))
    return (
        aggregate_cash_by_cluster(fact.dropna(subset=CLUSTER_KEY))
        .filter("net_payout != 0")
        .withColumn(
            "end",
            F.when(has_shortfall, cumulative_sums[0]).otherwise(cumulative_sums[1]),
        )
        .select(
            *daily_keys,
            F.last(F.when(~has_shortfall, cluster), ignorenulls=True)
            .over(boundary_window)
            .alias("from_cluster"),
            F.last(F.when(has_shortfall, cluster), ignorenulls=True)
            .over(boundary_window)
            .alias("to_cluster"),
            amount_or_zero(
                F.col("end") - F.lead("end", default=0).over(boundary_window)
            ).alias("transfer_amount"),
        )
        .filter("to_cluster IS NOT NULL AND transfer_amount > 0")
    )


def compute_daily_payouts(fact: DataFrame) -> DataFrame:
    """Compute ``cash_out`` and the number of ``payouts`` for each state and date present in the data."""
    payout_amount = amount_for_direction("OUT")
    return fact.groupBy("transaction_date", "state").agg(
        total(payout_amount).alias("cash_out"), F.count(payout_amount).alias("payouts")
    )


def fill_missing_dates(
    payouts: DataFrame, states: DataFrame, dates: Column
) -> DataFrame:
    """Return daily payouts for every combination of ``states`` and ``dates``, filling gaps with 0."""
    date_spine = (
        states.select("state").dropna().distinct().withColumn("transaction_date", dates)
    )
    return date_spine.join(payouts, ["transaction_date", "state"], "left").fillna(
        0, ["cash_out", "payouts"]
    )


def detect_payout_surges(
    fact: DataFrame, baseline_days: int = 28, threshold: float = 3.0
) -> DataFrame:
    """Compute each state's daily payout z-score against a trailing baseline, skipping dates without a full baseline."""
    payouts = checkpoint_df(compute_daily_payouts(fact))
    first_date, last_date = get_date_bounds(payouts, "transaction_date")
    baseline_window = (
        Window.partitionBy("state")
        .orderBy("transaction_date")
        .rowsBetween(-baseline_days, -1)
    )
    cash_out = F.col("cash_out").cast("double")
    return (
        fill_missing_dates(payouts, payouts, explode_date_range(first_date, last_date))
        .drop("payouts")
        .withColumns(
            {
                "baseline_mean": F.sum("cash_out").over(baseline_window).cast("double")
                / baseline_days,
                "baseline_stddev": F.stddev_samp(cash_out).over(baseline_window),
            }
        )
        .filter(
            F.col("transaction_date")
            >= F.lit(first_date and first_date + timedelta(baseline_days))
        )
        .withColumn(
            "z_score",
            F.try_divide(cash_out - F.col("baseline_mean"), "baseline_stddev"),
        )
        .withColumn("surge", F.coalesce(F.col("z_score") > threshold, F.lit(False)))
    )


def _with_net_payout(cash_totals: DataFrame) -> DataFrame:
    return cash_totals.withColumn("net_payout", F.col("cash_out") - F.col("cash_in"))


def daily_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report agents' daily cash outflows and inflows by state and by location cluster."""
    return aggregate_cash_by_state_and_cluster(read_table(spark, data_dir, FACT))


def terminal_float_requirement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the opening float each terminal needed to cover its daily payouts in chronological order."""
    return compute_required_floats(read_table(spark, data_dir, FACT))


def liquidity_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each night's cash budget across clusters by their net payouts over the past week."""
    return allocate_budget(read_table(spark, data_dir, FACT))


def cash_rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan nightly transfers that cover cluster shortfalls from surpluses in the same state."""
    return plan_transfers(read_table(spark, data_dir, FACT))


def liquidity_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each state's daily payout against its previous four weeks and flag surges."""
    return detect_payout_surges(read_table(spark, data_dir, FACT))
