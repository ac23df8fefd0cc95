"""Audits that validate stored fees, commissions and names against their business rules."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.money import commission, amount_or_zero, scheduled_fee
from tillbook.functions.naming import cluster_for, terminal_for
from tillbook.functions.statuses import succeeded
from tillbook.operators.lookups import code_list, skew_safe_join
from tillbook.plans.landing import attempts, filter_positive_amounts
from tillbook.schemas import AGENTS, FACT, GEOGRAPHY, LANDING, TRANSACTION_TYPES
from tillbook.sources.tables import read_table, read_tables

# Terminals round in binary floating point, which can be one cent off the exact fee.
FEE_TOLERANCE = Decimal("0.01")


def find_fee_mismatches(
    landing: DataFrame, txn_types: DataFrame, tolerance: Decimal = FEE_TOLERANCE
) -> DataFrame:
    """Return successful payments of a known type whose fee is missing or differs from the fee schedule."""
    return (
        filter_positive_amounts(attempts(landing.filter(succeeded())))
        .join(code_list(txn_types), "txn_type_id", "left_semi")
        .select(
            "batch_date",
            "txid",
            F.col("terminal_id").alias("terminalid"),
            F.col("txn_type_id").alias("txntypecode"),
            "transaction_amount",
            "fee_charged",
            scheduled_fee(F.col("txn_type_id"), F.col("transaction_amount")).alias(
                "expected_fee"
            ),
        )
        .withColumn(
            "difference",
            (F.col("fee_charged") - F.col("expected_fee")).cast("decimal(18,2)"),
        )
        .filter(F.coalesce(F.abs("difference") > F.lit(tolerance), F.lit(True)))
    )


def find_commission_mismatches(fact: DataFrame) -> DataFrame:
    """Return fact rows whose commission differs from the agent's fee share. ``overbooked`` treats nulls as 0."""
    expected = commission(F.col("fee_charged")).cast("decimal(18,4)")
    return fact.filter(~F.col("agent_commission").eqNullSafe(expected)).select(
        "transaction_date",
        "transaction_id",
        "terminal_id",
        "fee_charged",
        "agent_commission",
        expected.alias("expected_commission"),
        (F.zeroifnull("agent_commission") - F.zeroifnull(expected)).alias("overbooked"),
    )


def find_cluster_name_issues(geography: DataFrame, agents: DataFrame) -> DataFrame:
    """Return areas whose cluster name violates the naming rule or whose expected name is not unique."""
    areas_per_name = F.count("expected_cluster").over(
        Window.partitionBy("expected_cluster")
    )
    return (
        geography.select("geo_id", "lga", "state", "location_cluster")
        .withColumn("expected_cluster", cluster_for(F.col("lga")))
        .withColumn(
            "misnamed", ~F.col("location_cluster").eqNullSafe(F.col("expected_cluster"))
        )
        .withColumn("other_areas", F.greatest(areas_per_name - 1, F.lit(0)))
        .filter("misnamed OR other_areas > 0")
        .join(
            agents.groupBy("geo_id").agg(F.count("*").alias("agent_count")),
            "geo_id",
            "left",
        )
        .fillna(0, ["agent_count"])
    )


def find_terminal_mapping_issues(agents: DataFrame, fact: DataFrame) -> DataFrame:
    """Return agents whose terminal ID is missing, shared or misnumbered, with its transaction count and commission."""
    terminal_totals = fact.groupBy("terminal_id").agg(
        F.count("*").alias("txn_count"), F.sum("agent_commission").alias("commission")
    )
    agent_counts = (
        agents.dropna(subset=["terminal_id"])
        .groupBy("terminal_id")
        .agg(F.count("*").alias("holders"))
    )
    expected = terminal_for(F.col("agent_id"))
    problem = (
        F.when(F.col("terminal_id").isNull(), "MISSING")
        .when(F.col("holders") > 1, "SHARED")
        .when(F.col("terminal_id") != expected, "OFF_RULE")
    )
    return (
        skew_safe_join(
            agents,
            agent_counts.join(terminal_totals, "terminal_id", "left"),
            ["terminal_id"],
        )
        .select(
            "agent_id",
            "terminal_id",
            expected.alias("expected_terminal"),
            problem.alias("problem"),
            F.zeroifnull("txn_count").alias("txn_count"),
            amount_or_zero("commission", 4).alias("total_commission"),
        )
        .dropna(subset=["problem"])
    )


def fee_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payments whose fee differs from the fee schedule."""
    return find_fee_mismatches(
        *read_tables(spark, data_dir, LANDING, TRANSACTION_TYPES)
    )


def commission_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fact rows whose commission is inconsistent with their fee, for investigating settlement disputes."""
    return find_commission_mismatches(read_table(spark, data_dir, FACT))


def cluster_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outdated and ambiguous location-cluster names, with the number of agents affected by each."""
    return find_cluster_name_issues(*read_tables(spark, data_dir, GEOGRAPHY, AGENTS))


def terminal_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report agents whose commission may be misattributed because of an incorrect terminal mapping."""
    return find_terminal_mapping_issues(*read_tables(spark, data_dir, AGENTS, FACT))
