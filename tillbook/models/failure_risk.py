"""Predict the probability that a payment attempt fails.

A logistic regression fits the effects of hour and amount. Odds ratios are then estimated per transaction type and,
after that, per terminal, by comparing observed failures with the previous stage's predictions. They are shrunk
towards 1 for small samples. The regression trains on aggregated counts, so its cost does not grow with volume.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.statuses import has_final_status, failed
from tillbook.models.logistic import fit_log_odds, sigmoid
from tillbook.operators.checkpoints import checkpoint_df
from tillbook.operators.lookups import broadcast_if_small, skew_safe_join
from tillbook.plans.failures import attempt_count_aggs
from tillbook.plans.landing import parse_cells
from tillbook.schemas import LANDING
from tillbook.sources.tables import read_table

# Prior strength: each type and terminal is smoothed with this many pseudo-attempts at the expected failure rate.
PRIOR_ATTEMPTS = 12


def score_attempts(landing: DataFrame, last_training_date: date) -> DataFrame:
    """Train on batches up to ``last_training_date`` and predict ``failure_probability`` for later attempts."""
    amount_bucket = F.floor(F.log2(F.greatest("transaction_amount", F.lit(1))))
    attempts = parse_cells(
        landing.filter(has_final_status() & (F.col("terminalid") != ""))
    ).withColumns({"hour": F.hour("transaction_timestamp"), "size": amount_bucket})
    training_df = attempts.filter(F.col("batch_date") <= last_training_date)
    grouped_counts = checkpoint_df(
        training_df.groupBy("hour", "txntypecode", "size").agg(*attempt_count_aggs())
    )
    features = ["size", "size = 0", *[f"hour <=> {hour}" for hour in range(24)]]
    log_odds = fit_log_odds(
        grouped_counts, features, F.col("failures"), F.col("attempts")
    )

    type_effects = _estimate_effects(
        grouped_counts, "txntypecode", log_odds, "type_effect"
    )
    log_odds += F.zeroifnull("type_effect")
    per_attempt_df = training_df.withColumns(
        {"attempts": F.lit(1), "failures": failed().cast("int")}
    )
    terminal_effects = _estimate_effects(
        skew_safe_join(per_attempt_df, type_effects, ["txntypecode"]),
        "terminalid",
        log_odds,
        "terminal_effect",
    )
    scoring_df = skew_safe_join(
        attempts.filter(F.col("batch_date") > last_training_date),
        type_effects,
        ["txntypecode"],
    )
    return skew_safe_join(scoring_df, terminal_effects, ["terminalid"]).select(
        "batch_date",
        "txid",
        "createdat",
        "terminalid",
        failed().alias("failed"),
        sigmoid(log_odds + F.zeroifnull("terminal_effect")).alias(
            "failure_probability"
        ),
    )


def _estimate_effects(
    counts: DataFrame, key: str, log_odds: Column, output_col: str
) -> DataFrame:
    """Estimate the smoothed log odds ratio of observed to expected failures for each key."""
    expected = F.sum(sigmoid(log_odds) * F.col("attempts")) / F.sum("attempts")
    observed = (F.sum("failures") + PRIOR_ATTEMPTS * expected) / (
        F.sum("attempts") + PRIOR_ATTEMPTS
    )
    odds_ratio = F.try_divide(observed * (1 - expected), expected * (1 - observed))
    return broadcast_if_small(
        counts.groupBy(key).agg(F.log(odds_ratio).alias(output_col))
    )


def failure_risk_model(
    spark: SparkSession, data_dir: str, last_training_date: date = date(2026, 7, 24)
) -> DataFrame:
    """Return the attempts after the training period with their predicted failure probability and actual outcome."""
    return score_attempts(read_table(spark, data_dir, LANDING), last_training_date)
