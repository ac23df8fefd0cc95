"""Transaction anomaly scoring against terminal and customer baselines.

Baselines are aggregates per terminal and per phone number. They are applied leave-one-out, so an outlier cannot
bias its own baseline, and shrunk towards the network-wide baseline, so short histories do not give extreme
scores. Each signal is a negative log-likelihood ratio against the typical case, which makes the signals
additive.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.clock import timestamp_matches_date
from tillbook.operators.lookups import (
    build_agent_lookup,
    broadcast_if_small,
    build_customer_lookup,
    skew_safe_join,
)
from tillbook.schemas import AGENTS, CUSTOMERS, FACT
from tillbook.sources.tables import read_tables

OUTPUT_COLUMNS = [
    "transaction_date",
    "transaction_id",
    "terminal_id",
    "customer_phone",
    "transaction_amount",
]
HOURS_PER_SHIFT = 4
SHIFTS = range(24 // HOURS_PER_SHIFT)
# Prior strength: each baseline is smoothed with this many pseudo-transactions from the network-wide distribution.
PRIOR_ROWS = 8
# Variance floor for log amounts (about 10% standard deviation), even when all past amounts are identical.
MIN_VARIANCE = 0.01
# Flag a transaction for review if it is at least 1,000 times less likely than a typical one.
REVIEW_THRESHOLD = math.log(1_000)


def score_transactions(
    fact: DataFrame, agents: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return every fact row with its ``anomaly_score``, top contributing signal and review flag."""
    transactions = fact.select(
        *OUTPUT_COLUMNS,
        F.log("transaction_amount").alias("size"),
        F.when(
            timestamp_matches_date(),
            F.floor(F.hour("transaction_timestamp") / HOURS_PER_SHIFT),
        ).alias("shift"),
    )
    log_amount = F.col("size")
    moments = F.array(
        F.count(log_amount),
        F.zeroifnull(F.sum(log_amount)),
        F.zeroifnull(F.sum(log_amount * log_amount)),
    )
    shift_counts = F.array(
        *[F.count_if(F.col("shift") == shift) for shift in SHIFTS]
    ).alias("shifts")
    global_stats = transactions.agg(
        F.zeroifnull(F.avg(log_amount)),
        F.zeroifnull(F.var_pop(log_amount)),
        shift_counts,
    ).first()
    terminal_stats = broadcast_if_small(
        transactions.dropna(subset=["terminal_id"])
        .groupBy("terminal_id")
        .agg(moments.alias("terminal_sizes"), shift_counts)
        .join(build_agent_lookup(agents), "terminal_id", "left")
    )
    customer_stats = broadcast_if_small(
        transactions.dropna(subset=["customer_phone"])
        .groupBy("customer_phone")
        .agg(moments.alias("customer_sizes"))
        .join(build_customer_lookup(customers), "customer_phone", "left")
    )
    mean, variance, global_shift_counts = global_stats
    quality_penalty = REVIEW_THRESHOLD / 2
    signals = {
        "AMOUNT_FOR_TERMINAL": _amount_anomaly_score(
            F.col("terminal_sizes"), mean, variance
        )
        / 2,
        "AMOUNT_FOR_CUSTOMER": _amount_anomaly_score(
            F.col("customer_sizes"), mean, variance
        )
        / 2,
        "TIME_FOR_TERMINAL": _time_anomaly_score(global_shift_counts),
        "IMPOSSIBLE_AMOUNT": F.when(log_amount.isNull(), REVIEW_THRESHOLD),
        "IMPOSSIBLE_TIME": F.when(F.col("shift").isNull(), quality_penalty),
        "UNKNOWN_TERMINAL": F.when(F.col("agent_id").isNull(), quality_penalty),
        "UNKNOWN_CUSTOMER": F.when(F.col("customer_id").isNull(), quality_penalty / 2),
    }
    top_signal = F.greatest(
        *[
            F.struct(F.col(name).alias("points"), F.lit(name).alias("name"))
            for name in signals
        ]
    )
    return (
        skew_safe_join(
            skew_safe_join(transactions, customer_stats, ["customer_phone"]),
            terminal_stats,
            ["terminal_id"],
        )
        .withColumns({name: F.zeroifnull(score) for name, score in signals.items()})
        .select(
            *OUTPUT_COLUMNS,
            "agent_id",
            "customer_id",
            sum(map(F.col, signals)).alias("anomaly_score"),
            top_signal["name"].alias("main_signal"),
        )
        .withColumn("review", F.col("anomaly_score") >= REVIEW_THRESHOLD)
    )


def _amount_anomaly_score(
    moments: Column, prior_mean: float, prior_var: float
) -> Column:
    """Return half the squared z-score of the log amount. Below-average amounts are not a risk and score zero."""
    log_amount = F.col("size")
    count = moments[0] - 1 + PRIOR_ROWS
    mean = (moments[1] - log_amount + PRIOR_ROWS * prior_mean) / count
    var = (
        moments[2]
        - log_amount * log_amount
        + PRIOR_ROWS * (prior_var + prior_mean * prior_mean)
    ) / count - mean * mean
    excess = F.greatest(log_amount - F.coalesce(mean, F.lit(prior_mean)), F.lit(0.0))
    return (
        excess
        * excess
        / (2 * F.greatest(F.coalesce(var, F.lit(prior_var)), F.lit(MIN_VARIANCE)))
    )


def _time_anomaly_score(global_shift_counts: list[int]) -> Column:
    """Return the log ratio of smoothed counts between the terminal's busiest shift and the transaction's shift."""
    priors = [
        PRIOR_ROWS * (count + 1) / (sum(global_shift_counts) + len(SHIFTS))
        for count in global_shift_counts
    ]
    one_hot = [(F.col("shift") == shift).cast("int") for shift in SHIFTS]
    weights = F.array(
        *[
            F.zeroifnull(F.col("shifts")[shift] - one_hot[shift]) + priors[shift]
            for shift in SHIFTS
        ]
    )
    return F.log(F.array_max(weights) / F.get(weights, F.col("shift").cast("int")))


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every transaction, so risk officers can review the highest-scoring ones."""
    return score_transactions(*read_tables(spark, data_dir, FACT, AGENTS, CUSTOMERS))
