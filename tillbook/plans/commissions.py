"""Agent commissions, network margins and tier recommendations.

The fact table has no tier column. It is aggregated per terminal before the agent lookup, so
high-volume terminals do not skew the join.
"""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.clock import transaction_month
from tillbook.functions.money import (
    COMMISSION_RATE,
    commission,
    amount_or_zero,
    safe_divide,
    total,
)
from tillbook.operators.lookups import build_agent_lookup, skew_safe_join, with_agent
from tillbook.operators.ordered import with_ranks
from tillbook.operators.survivors import first_per_key
from tillbook.schemas import AGENTS, COMMISSION_RATES, FACT, TRANSACTION_KEY
from tillbook.sources.tables import read_tables

# The commission tiers from lowest to highest.
BRONZE, SILVER, GOLD = TIERS = ("Bronze", "Silver", "Gold")
# Tiered rates to simulate against the flat commission rate that all agents receive.
TIERED_RATES = {BRONZE: Decimal("0.65"), SILVER: Decimal("0.70"), GOLD: Decimal("0.75")}


def compute_daily_commissions(fact: DataFrame, agents: DataFrame) -> DataFrame:
    """Compute total commission and the number of active agents per date and current tier."""
    daily_totals = fact.groupBy("transaction_date", "terminal_id").agg(
        F.count("*").alias("txn_count"), F.sum("agent_commission").alias("commission")
    )
    return (
        with_agent(daily_totals, agents, "tier_level")
        .groupBy("transaction_date", "tier_level")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            F.count("agent_id").alias("agents"),
            total("commission", 4).alias("total_commission"),
        )
    )


def compute_monthly_margins(fact: DataFrame, agents: DataFrame) -> DataFrame:
    """Compute the margin (fees minus commission) per month, current tier and transaction type."""
    monthly_totals = fact.groupBy(
        transaction_month(), "terminal_id", "transaction_name"
    ).agg(
        F.count("*").alias("txn_count"),
        F.sum("fee_charged").alias("fees"),
        F.sum("agent_commission").alias("paid"),
    )
    return (
        with_agent(monthly_totals, agents, "tier_level")
        .groupBy("transaction_month", "tier_level", "transaction_name")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            total("fees").alias("total_fees"),
            total("paid", 4).alias("total_commission"),
        )
        .withColumn("margin", F.col("total_fees") - F.col("total_commission"))
        .withColumn("margin_rate", safe_divide(F.col("margin"), F.col("total_fees")))
    )


def compute_monthly_settlements(fact: DataFrame, agents: DataFrame) -> DataFrame:
    """Reconcile booked commission with commission due, per month and terminal.

    Commission is due once per transaction with an ID and a positive amount, even if it has duplicate rows.
    """
    transactions = fact.filter(F.col("terminal_id").isNotNull())
    payable = transactions.filter(
        "transaction_id IS NOT NULL AND transaction_amount > 0"
    )
    due = (
        first_per_key(
            payable,
            TRANSACTION_KEY,
            ["transaction_timestamp", "terminal_id", "fee_charged"],
        )
        .groupBy(transaction_month(), "terminal_id")
        .agg(F.count("*").alias("payable_count"), F.sum("fee_charged").alias("fees"))
    )
    booked = transactions.groupBy(transaction_month(), "terminal_id").agg(
        total("agent_commission", 4).alias("booked")
    )
    due_commission = amount_or_zero(commission(F.col("fees")), 4)
    return (
        booked.join(due, ["transaction_month", "terminal_id"], "left")
        .join(build_agent_lookup(agents), "terminal_id", "left")
        .select(
            "transaction_month",
            "terminal_id",
            "agent_id",
            F.zeroifnull("payable_count").alias("payable_count"),
            F.col("booked").alias("booked_commission"),
            due_commission.alias("due_commission"),
            (F.col("booked") - due_commission).alias("overbooked"),
            amount_or_zero(F.round(due_commission, 2)).alias("payout"),
        )
    )


def propose_tiers(
    fact: DataFrame, agents: DataFrame, gold_percent: int = 20, silver_percent: int = 30
) -> DataFrame:
    """Propose a tier for each agent by volume rank, and indicate whether it is an upgrade or a downgrade."""
    volumes = (
        fact.filter("terminal_id IS NOT NULL AND transaction_amount > 0")
        .groupBy("terminal_id")
        .agg(F.sum("transaction_amount").alias("volume"))
    )
    agent_totals = skew_safe_join(agents, volumes, ["terminal_id"]).select(
        "agent_id", "tier_level", amount_or_zero("volume").alias("total_amount")
    )
    agent_count = agents.count()
    scaled_rank = F.col("volume_rank") * 100
    proposed_tier = (
        F.when(F.col("total_amount") == 0, BRONZE)
        .when(scaled_rank <= agent_count * gold_percent, GOLD)
        .when(scaled_rank <= agent_count * (gold_percent + silver_percent), SILVER)
        .otherwise(BRONZE)
    )
    current_index, proposed_index = (
        F.array_position(F.lit(list(TIERS)), F.col(name))
        for name in ("tier_level", "proposed_tier")
    )
    movement = (
        F.when(proposed_index > current_index, "UP")
        .when(proposed_index < current_index, "DOWN")
        .otherwise("SAME")
    )
    return (
        with_ranks(agent_totals, [], {"volume_rank": "total_amount"})
        .withColumn("proposed_tier", proposed_tier)
        .withColumn("movement", F.when(current_index > 0, movement))
    )


def simulate_tier_rates(
    fact: DataFrame, agents: DataFrame, rates: Mapping[str, Decimal] = TIERED_RATES
) -> DataFrame:
    """Simulate commission and margin under tiered rates, per month and proposed tier.

    Terminals without an agent and tiers missing from ``rates`` fall back to the flat rate.
    """
    proposed_tiers = propose_tiers(fact, agents).select("agent_id", "proposed_tier")
    monthly_totals = fact.groupBy(transaction_month(), "terminal_id").agg(
        F.sum("fee_charged").alias("fees")
    )
    rate = F.coalesce(
        *[F.when(F.col("proposed_tier") == tier, rates[tier]) for tier in rates],
        F.lit(COMMISSION_RATE)
    )
    return (
        with_agent(
            monthly_totals, agents.join(proposed_tiers, "agent_id"), "proposed_tier"
        )
        .groupBy("transaction_month", "proposed_tier")
        .agg(
            F.count("agent_id").alias("agents"),
            total("fees").alias("total_fees"),
            total(commission(F.col("fees")), 4).alias("flat_commission"),
            total(F.col("fees") * rate, 4).alias("graded_commission"),
        )
        .withColumn("extra_cost", F.col("graded_commission") - F.col("flat_commission"))
        .withColumn(
            "margin_rate",
            1 - safe_divide(F.col("graded_commission"), F.col("total_fees")),
        )
    )


def simulate_rate_schedule(
    fact: DataFrame, agents: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Simulate commission per month and current tier, using the tier's effective rate on each date.

    A rate applies until the tier's next rate starts. For equal start dates, the higher ID is treated as a correction.
    Incomplete rates are ignored, and dates without a rate fall back to the flat rate. The window runs over
    daily totals per tier rather than individual payments.
    """
    date_column = "transaction_date"
    daily_totals = fact.groupBy(date_column, "terminal_id").agg(
        F.sum("fee_charged").alias("fees")
    )
    fees = (
        with_agent(daily_totals, agents, "tier_level")
        .groupBy("tier_level", date_column)
        .agg(total("fees").alias("fees"))
    )
    by_start_date = schedule.dropna().groupBy(
        "tier_level", F.col("valid_from").alias(date_column)
    )
    rates = by_start_date.agg(F.max_by("commission_rate", "rate_id").alias("rate"))
    effective_rate = F.last("rate", ignorenulls=True).over(
        Window.partitionBy("tier_level").orderBy(date_column)
    )
    return (
        fees.unionByName(rates, allowMissingColumns=True)
        .withColumn("rate", effective_rate)
        .dropna(subset=["fees"])
        .groupBy(transaction_month(), "tier_level")
        .agg(
            total("fees").alias("total_fees"),
            total(F.when(F.col("rate").isNull(), F.col("fees"))).alias(
                "fees_without_rate"
            ),
            total(commission(F.col("fees")), 4).alias("flat_commission"),
            total(F.col("fees") * F.coalesce("rate", F.lit(COMMISSION_RATE)), 4).alias(
                "scheduled_commission"
            ),
        )
        .withColumn(
            "extra_cost", F.col("scheduled_commission") - F.col("flat_commission")
        )
    )


def commission_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily agent commission by tier."""
    return compute_daily_commissions(*read_tables(spark, data_dir, FACT, AGENTS))


def margin_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly margin after commission, by tier and transaction type."""
    return compute_monthly_margins(*read_tables(spark, data_dir, FACT, AGENTS))


def commission_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each terminal's monthly payout against its booked commission."""
    return compute_monthly_settlements(*read_tables(spark, data_dir, FACT, AGENTS))


def tier_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a tier for every agent: Gold for the top 20% by volume, Silver for the next 30%."""
    return propose_tiers(*read_tables(spark, data_dir, FACT, AGENTS))


def tier_rate_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the margin impact of applying tiered commission rates to the proposed volume-based tiers."""
    return simulate_tier_rates(*read_tables(spark, data_dir, FACT, AGENTS))


def rate_schedule_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the proposed effective-dated commission rates would have cost compared with the flat rate."""
    return simulate_rate_schedule(
        *read_tables(spark, data_dir, FACT, AGENTS, COMMISSION_RATES)
    )
