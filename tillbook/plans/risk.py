"""Fraud indicators: duplicate charges, high-risk terminals, and terminals linked by shared customers.

Terminals and phones form a bipartite graph, so a phone seen at a million terminals adds a million edges
rather than an edge for every pair of terminals.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.clock import exact_seconds_between, timestamp_matches_date
from tillbook.functions.money import safe_divide, total
from tillbook.functions.statuses import failed, is_kyc_unverified
from tillbook.operators.checkpoints import checkpoint_df
from tillbook.operators.components import connected_components
from tillbook.operators.lookups import skew_safe_join, with_customer
from tillbook.operators.neighbours import Outlinks
from tillbook.operators.ordered import with_previous_row, with_ranks
from tillbook.plans.customers import UNVERIFIED_LIMIT
from tillbook.plans.landing import attempts
from tillbook.schemas import CUSTOMERS, FACT, LANDING
from tillbook.sources.tables import read_table, read_tables

HAS_TERMINAL_AND_PHONE = "terminal_id IS NOT NULL AND customer_phone IS NOT NULL"
CHECKPOINT_INTERVAL = 2


def find_duplicate_charges(fact: DataFrame, within_seconds: int = 300) -> DataFrame:
    """Find payments that follow a matching payment with a different ID by at most ``within_seconds``.

    The input needs no deduplication: every copy of a row after the first follows a row with the same ID.
    """
    payment_keys = [
        "terminal_id",
        "customer_phone",
        "transaction_name",
        "transaction_amount",
    ]
    order_by = ["transaction_timestamp", "transaction_id"]
    payments = (
        fact.filter((F.col("transaction_amount") > 0) & timestamp_matches_date())
        .select(*payment_keys, *order_by)
        .dropna()
    )
    previous_id = F.col("previous.transaction_id")
    gap_seconds = exact_seconds_between(
        F.col("previous.transaction_timestamp"), F.col("transaction_timestamp")
    )
    return (
        with_previous_row(payments, payment_keys, order_by, "previous")
        .filter(
            (previous_id != F.col("transaction_id")) & (gap_seconds <= within_seconds)
        )
        .select(
            *payment_keys,
            *order_by,
            previous_id.alias("previous_id"),
            gap_seconds.cast("bigint").alias("gap_seconds"),
        )
    )


def compute_risk_scores(
    landing: DataFrame, customers: DataFrame, min_rows: int = 20
) -> DataFrame:
    """Rank terminals by their shares of failed, invalid-amount and KYC-unverified attempts.

    For each metric, a terminal scores one point for every terminal with a lower share.
    """
    flagged_attempts = attempts(landing.filter("terminalid != ''")).select(
        "terminal_id",
        "customer_phone",
        failed().alias("failed"),
        F.coalesce(F.col("transaction_amount") <= 0, F.lit(True)).alias("unsound"),
    )
    risk_conditions = {
        "failed_share": F.col("failed"),
        "bad_amount_share": F.col("unsound"),
        "unverified_share": is_kyc_unverified(),
    }
    terminals = (
        with_customer(flagged_attempts, customers, "kyc_status")
        .groupBy("terminal_id")
        .agg(
            F.count("*").alias("row_count"),
            *[
                safe_divide(F.count_if(condition), F.count("*")).alias(name)
                for name, condition in risk_conditions.items()
            ],
        )
        .filter(F.col("row_count") >= min_rows)
    )
    rank_columns = {f"{name}_place": name for name in risk_conditions}
    risk_points = sum(F.col(rank_column) - 1 for rank_column in rank_columns).alias(
        "risk_points"
    )
    scored = with_ranks(terminals, [], rank_columns, descending=False).select(
        *terminals.columns, risk_points
    )
    return with_ranks(scored, [], {"risk_rank": "risk_points"})


def detect_rings(fact: DataFrame, min_amount: int = UNVERIFIED_LIMIT) -> DataFrame:
    """Find connected components of terminals linked by unverified phones making large payments.

    Each phone links its terminals to an anchor, the one with the lowest ID. The phone counts towards the ring's
    totals only at that anchor.
    """
    edges = checkpoint_df(
        fact.filter(HAS_TERMINAL_AND_PHONE)
        .filter((F.col("transaction_amount") >= min_amount) & is_kyc_unverified())
        .groupBy("terminal_id", "customer_phone")
        .agg(F.sum("transaction_amount").alias("amount"))
    )
    phones = edges.groupBy("customer_phone").agg(
        F.min("terminal_id").alias("node"), F.sum("amount").alias("moved")
    )
    components = connected_components(
        skew_safe_join(edges, phones, ["customer_phone"]).select("terminal_id", "node")
    )
    anchor_totals = phones.groupBy("node").agg(
        F.count("*").alias("phones"), F.sum("moved").alias("moved")
    )
    ring_totals = (
        components.join(anchor_totals, "node", "left")
        .groupBy("component")
        .agg(
            F.count("*").alias("ring_terminals"),
            F.sum("phones").alias("ring_phones"),
            total("moved").alias("ring_amount"),
        )
    )
    ring_members = skew_safe_join(components, ring_totals, ["component"])
    return ring_members.withColumnsRenamed(
        {"node": "terminal_id", "component": "ring_id"}
    )


def propagate_risk(
    fact: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Propagate each terminal's share of KYC-unverified transactions through shared phones.

    In each iteration, every phone takes the mean score of its terminals, and every terminal takes a weighted
    average of its own risk and the mean score of its phones. Scores are checkpointed periodically to limit
    recomputation after an executor failure.
    """
    terminal_key = "terminal_id"
    phone_key = "customer_phone"
    edges = checkpoint_df(
        fact.filter(HAS_TERMINAL_AND_PHONE)
        .groupBy(terminal_key, phone_key)
        .agg(F.count("*").alias("rows"), F.count_if(is_kyc_unverified()).alias("risky"))
    )
    own_risk = safe_divide(F.sum("risky"), F.sum("rows"))
    terminals = checkpoint_df(
        edges.groupBy(terminal_key).agg(
            F.count("*").alias("phones"), own_risk.alias("own_risk")
        )
    )
    weighted_score = (1 - damping) * F.max("own_risk") + damping * F.avg("score")
    scores = terminals.select(terminal_key, F.col("own_risk").alias("score"))
    with Outlinks(edges, terminal_key, phone_key) as to_phones, Outlinks(
        edges, phone_key, terminal_key
    ) as to_terminals:
        for iteration in range(1, iterations + 1):
            phone_scores = (
                to_phones.send(scores)
                .groupBy(phone_key)
                .agg(F.avg("score").alias("score"))
            )
            messages = to_terminals.send(phone_scores).unionByName(
                terminals, allowMissingColumns=True
            )
            scores = messages.groupBy(terminal_key).agg(weighted_score.alias("score"))
            if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = checkpoint_df(scores)
    return terminals.join(scores, terminal_key).withColumnRenamed(
        "score", "network_risk"
    )


def double_charge_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate charges: matching payments with different IDs within five minutes."""
    return find_duplicate_charges(read_table(spark, data_dir, FACT))


def terminal_risk_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank terminals by risk, based on failures, invalid amounts and unverified customers."""
    return compute_risk_scores(*read_tables(spark, data_dir, LANDING, CUSTOMERS))


def terminal_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of terminals where the same unverified customers make large payments."""
    return detect_rings(read_table(spark, data_dir, FACT))


def terminal_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each terminal's KYC risk, including risk propagated from connected terminals."""
    return propagate_risk(read_table(spark, data_dir, FACT))
