"""Predict the probability that a terminal active in one month has no transactions in the next.

Each earlier terminal-month is a training example, labelled by the following month's activity. A terminal has at
most one row per month, so window partitions are bounded by the number of months.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.clock import month_start
from tillbook.models.logistic import fit_log_odds, sigmoid
from tillbook.operators.calendars import add_months
from tillbook.operators.checkpoints import checkpoint_df
from tillbook.schemas import FACT
from tillbook.sources.tables import read_table

FEATURES = {
    "activity": "ln(rows)",
    "barely used": "1 / rows",
    "silence at the end of the month": "ln(1 + idle_days)",
    "payments missed during that silence": "ln(1 + idle_days * rows / (31 - idle_days))",
    "activity that lies early in the month": "mean_age * rows / (rows + 3)",
    "decline against earlier months": "ln(rows / usual_rows)",
}


def build_monthly_terminal_features(fact: DataFrame) -> DataFrame:
    """Build month-end features for each active terminal-month, labelled by whether the next month was inactive."""
    days_to_month_end = F.datediff(F.last_day("transaction_date"), "transaction_date")
    terminal_window = Window.partitionBy("terminal_id").orderBy("month")
    return (
        fact.filter(F.col("terminal_id").isNotNull())
        .groupBy("terminal_id", month_start("transaction_date").alias("month"))
        .agg(
            F.count("*").alias("rows"),
            F.min(days_to_month_end).alias("idle_days"),
            F.avg(days_to_month_end).alias("mean_age"),
        )
        .withColumns(
            {
                "usual_rows": F.avg("rows").over(terminal_window),
                "went_dormant": ~F.lead("month")
                .over(terminal_window)
                .eqNullSafe(F.add_months("month", 1)),
            }
        )
    )


def score_terminals(fact: DataFrame, month: date) -> DataFrame:
    """Score the terminals active in ``month`` with a model trained only on data up to the end of that month."""
    month = month.replace(day=1)
    features_df = checkpoint_df(
        build_monthly_terminal_features(
            fact.filter(F.col("transaction_date") < add_months(month, 2))
        )
    )
    training_df = features_df.filter(F.col("month") < month)
    log_odds = fit_log_odds(
        training_df,
        list(FEATURES.values()),
        F.col("went_dormant").cast("int"),
        F.lit(1),
    )
    scoring_df = features_df.filter(F.col("month") == month)
    return scoring_df.select(
        "terminal_id",
        "rows",
        "went_dormant",
        sigmoid(log_odds).alias("dormancy_probability"),
    )


def dormancy_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terminals active in May 2026 with their predicted June dormancy probability and actual outcome."""
    return score_terminals(
        read_table(spark, data_dir, FACT), date(2026, 5, 1)
    ).withColumnRenamed("rows", "may_rows")
