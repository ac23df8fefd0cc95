"""Terminal performance metrics, rankings and statements."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.clock import transaction_month
from tillbook.functions.money import amount_or_zero, safe_divide, total
from tillbook.operators.checkpoints import checkpoint_df
from tillbook.operators.crowding import window_by_keys
from tillbook.operators.lookups import build_agent_lookup
from tillbook.operators.ordered import with_running_totals, with_ranks
from tillbook.schemas import AGENTS, FACT
from tillbook.sources.tables import read_table, read_tables

STATEMENT_ORDER = [
    "transaction_date",
    "transaction_timestamp",
    "transaction_id",
    "transaction_amount",
    "agent_commission",
]


def compute_terminal_totals(fact: DataFrame) -> DataFrame:
    """Compute each terminal's volume, fees, commission, distinct customers, active days and share of total fees."""
    transactions = _drop_null_terminals(fact)
    customer_counts = transactions.groupBy("terminal_id").agg(
        F.count_distinct("customer_phone").alias("customers")
    )
    totals = transactions.groupBy("terminal_id").agg(
        F.count("*").alias("txn_count"),
        *_amount_and_fee_aggs(),
        total("agent_commission", 4).alias("total_commission"),
        F.count_distinct("transaction_date").alias("active_days"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )
    totals = checkpoint_df(totals)
    return totals.join(customer_counts, "terminal_id").select(
        "terminal_id",
        "txn_count",
        "total_amount",
        "total_fees",
        "total_commission",
        "customers",
        "active_days",
        "first_date",
        "last_date",
        safe_divide(
            F.col("total_fees"), totals.agg(total("total_fees")).scalar()
        ).alias("fee_share"),
    )


def rank_terminals_daily(fact: DataFrame) -> DataFrame:
    """Rank terminals daily by amount and by fees, and add the day-over-day gain in amount rank."""
    totals = (
        _drop_null_terminals(fact)
        .groupBy("transaction_date", "terminal_id")
        .agg(*_amount_and_fee_aggs())
    )
    ranked = with_ranks(
        totals,
        ["transaction_date"],
        {"amount_rank": "total_amount", "fee_rank": "total_fees"},
    )
    terminal_window = window_by_keys("terminal_id").orderBy("transaction_date")
    active_previous_day = (
        F.datediff("transaction_date", F.lag("transaction_date").over(terminal_window))
        == 1
    )
    rank_gain = F.lag("amount_rank").over(terminal_window) - F.col("amount_rank")
    return ranked.withColumn("rank_gain", F.when(active_previous_day, rank_gain))


def get_monthly_top_terminals(
    fact: DataFrame, agents: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's ``top_n`` terminals by fees. Spark applies the limit within each task before shuffling."""
    order_by = [F.desc("total_fees"), F.desc("total_amount"), F.asc("terminal_id")]
    month_window = Window.partitionBy("transaction_month").orderBy(*order_by)
    agent_columns = ["agent_name", "tier_level"]
    metric_columns = ["txn_count", "total_amount", "total_fees"]
    return (
        _drop_null_terminals(fact)
        .groupBy(transaction_month(), "terminal_id")
        .agg(F.count("*").alias("txn_count"), *_amount_and_fee_aggs())
        .withColumn("position", F.row_number().over(month_window))
        .filter(F.col("position") <= top_n)
        .join(build_agent_lookup(agents, *agent_columns), "terminal_id", "left")
        .select(
            "transaction_month",
            "position",
            "terminal_id",
            "agent_id",
            *agent_columns,
            *metric_columns,
        )
    )


def build_statement_lines(fact: DataFrame) -> DataFrame:
    """Number each terminal's transactions chronologically and add a running commission total."""
    lines = with_running_totals(
        _drop_null_terminals(fact).select("terminal_id", *STATEMENT_ORDER),
        ["terminal_id"],
        [F.asc_nulls_last(name) for name in STATEMENT_ORDER],
        {"line_no": F.lit(1), "earned": F.zeroifnull("agent_commission")},
    )
    return lines.select(
        "terminal_id",
        "line_no",
        *STATEMENT_ORDER,
        amount_or_zero("earned", 4).alias("running_commission"),
    )


def _drop_null_terminals(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("terminal_id").isNotNull())


def _amount_and_fee_aggs() -> list[Column]:
    return [
        total("transaction_amount").alias("total_amount"),
        total("fee_charged").alias("total_fees"),
    ]


def terminal_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each terminal's volume and fee revenue over the whole fact table."""
    return compute_terminal_totals(read_table(spark, data_dir, FACT))


def terminal_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each terminal's daily rank by volume and by fee revenue, with the change in volume rank."""
    return rank_terminals_daily(read_table(spark, data_dir, FACT))


def top_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten terminals by fee revenue, with their agents."""
    return get_monthly_top_terminals(*read_tables(spark, data_dir, FACT, AGENTS))
