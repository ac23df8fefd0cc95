"""Agent network health reports: underperforming agents, dormant agents and underserved areas."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.clock import transaction_month
from tillbook.functions.money import (
    amount_for_direction,
    amount_or_zero,
    safe_divide,
    total,
)
from tillbook.operators.calendars import get_distinct_dates, explode_dates
from tillbook.operators.checkpoints import checkpoint_df
from tillbook.operators.lookups import build_agent_lookup, skew_safe_join
from tillbook.schemas import AGENTS, FACT, GEOGRAPHY
from tillbook.sources.tables import read_tables


def find_agents_below_tier_average(
    fact: DataFrame, agents: DataFrame, threshold_pct: int = 50
) -> DataFrame:
    """Find agents whose monthly volume is below ``threshold_pct`` percent of their tier's mean, including idle agents.

    Agents are eligible from their first full month after signing up.
    """
    monthly_volumes = (
        fact.filter(F.col("terminal_id").isNotNull())
        .groupBy(transaction_month(), "terminal_id")
        .agg(
            F.count("*").alias("txn_count"), F.sum("transaction_amount").alias("volume")
        )
    )
    eligible_agents = agents.withColumn(
        "transaction_month",
        explode_dates(get_distinct_dates(fact, transaction_month())),
    ).filter("signup_date IS NULL OR signup_date < transaction_month")
    agent_months = checkpoint_df(
        skew_safe_join(
            eligible_agents, monthly_volumes, ["transaction_month", "terminal_id"]
        ).select(
            "transaction_month",
            "agent_id",
            "terminal_id",
            "tier_level",
            F.zeroifnull("txn_count").alias("txn_count"),
            amount_or_zero("volume").alias("total_amount"),
        )
    )
    tier_keys = ["transaction_month", "tier_level"]
    tier_totals = agent_months.groupBy(*tier_keys).agg(
        F.sum("total_amount").alias("tier_amount"), F.count("*").alias("peers")
    )
    return (
        skew_safe_join(agent_months, tier_totals, tier_keys)
        .filter(
            F.col("total_amount") * F.col("peers") * 100
            < F.col("tier_amount") * threshold_pct
        )
        .select(
            *agent_months.columns,
            safe_divide(F.col("tier_amount"), F.col("peers")).alias("tier_average")
        )
    )


def find_idle_agents(
    fact: DataFrame, agents: DataFrame, as_of: date, lookback_days: int = 30
) -> DataFrame:
    """Find agents who signed up before the lookback period ending on ``as_of`` and had no transactions during it."""
    lookback_start = as_of - timedelta(lookback_days - 1)
    last_activity = (
        fact.filter(
            F.col("terminal_id").isNotNull() & (F.col("transaction_date") <= as_of)
        )
        .groupBy("terminal_id")
        .agg(F.max("transaction_date").alias("last_active_date"))
    )
    eligible_agents = agents.filter(
        F.col("signup_date").isNull() | (F.col("signup_date") < lookback_start)
    )
    return (
        skew_safe_join(eligible_agents, last_activity, ["terminal_id"])
        .filter(
            F.col("last_active_date").isNull()
            | (F.col("last_active_date") < lookback_start)
        )
        .select(
            "agent_id", "agent_name", "terminal_id", "tier_level", "last_active_date"
        )
        .withColumn("idle_days", F.datediff(F.lit(as_of), "last_active_date"))
    )


def compute_agent_coverage(
    fact: DataFrame, agents: DataFrame, geography: DataFrame
) -> DataFrame:
    """Compute agent counts and demand per area and per region, flagging any with no active agent as ``underserved``."""
    terminal_totals = fact.groupBy("terminal_id").agg(
        F.count("*").alias("txn_count"),
        F.sum("transaction_amount").alias("total_amount"),
        F.sum(amount_for_direction("OUT")).alias("cash_out"),
    )
    demand_aggs = [F.zeroifnull(F.sum("txn_count")).alias("txn_count")]
    demand_aggs += [total(name).alias(name) for name in ("total_amount", "cash_out")]
    demand = (
        terminal_totals.join(build_agent_lookup(agents, "geo_id"), "terminal_id")
        .groupBy("geo_id")
        .agg(F.count("*").alias("active_agents"), *demand_aggs)
    )
    area_keys = ["region", "geo_id", "state"]
    agent_aggs = [
        F.zeroifnull(F.sum(name)).alias(name) for name in ("agents", "active_agents")
    ]
    return (
        geography.join(
            agents.groupBy("geo_id").agg(F.count("*").alias("agents")), "geo_id", "left"
        )
        .join(demand, "geo_id", "left")
        .groupingSets([area_keys, ["region"]], *area_keys)
        .agg(
            F.when(F.grouping("geo_id") == 1, "region")
            .otherwise("area")
            .alias("level"),
            *agent_aggs,
            *demand_aggs
        )
        .select(
            "level",
            *area_keys,
            "agents",
            "active_agents",
            "txn_count",
            "total_amount",
            "cash_out"
        )
        .withColumn("underserved", F.col("active_agents") == 0)
    )


def underperforming_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report agents whose monthly volume is less than half their tier's average."""
    return find_agents_below_tier_average(*read_tables(spark, data_dir, FACT, AGENTS))


def dormant_agents(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 6, 30)
) -> DataFrame:
    """Report agents with no transactions in the last 30 days, and how long they have been idle."""
    return find_idle_agents(*read_tables(spark, data_dir, FACT, AGENTS), as_of)


def regional_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report demand and agent coverage for every area and region, and flag the underserved ones."""
    return compute_agent_coverage(
        *read_tables(spark, data_dir, FACT, AGENTS, GEOGRAPHY)
    )
