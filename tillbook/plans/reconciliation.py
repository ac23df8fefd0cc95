"""Reconcile row counts and amounts between the gateways, the fact table and the archive.

Datasets are compared with a union and an aggregation, which needs one shuffle and no outer join.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.functions.statuses import succeeded
from tillbook.operators.calendars import (
    get_date_bounds,
    get_distinct_dates,
    explode_date_range,
    date_partition_filter,
)
from tillbook.operators.checkpoints import checkpoint_df
from tillbook.operators.together import map_concurrently
from tillbook.plans.landing import attempts
from tillbook.plans.validation import (
    DUPLICATE,
    INVALID,
    LOADED,
    NON_FINANCIAL,
    NOT_SUCCESS,
    OUTCOMES,
)
from tillbook.schemas import ARCHIVE, FACT, LANDING, TRANSACTION_KEY
from tillbook.sources.tables import read_table, read_tables

TERMINAL_DAY_KEY = ["batch_date", "terminal_id"]


def compute_layer_totals(classified: DataFrame) -> DataFrame:
    """Aggregate classified landing rows into counts and amounts by outcome, per date and terminal."""
    outcome = F.col("outcome")

    def sum_amount_for(*outcomes: str) -> Column:
        return total(F.when(outcome.isin(*outcomes), F.col("transaction_amount")))

    return classified.groupBy(
        "batch_date", F.col("terminalid").alias("terminal_id")
    ).agg(
        F.count("*").alias("landing_rows"),
        *[
            F.count_if(outcome == name).alias(f"{name.lower()}_rows")
            for name in OUTCOMES
        ],
        total("transaction_amount").alias("landing_amount"),
        sum_amount_for(LOADED).alias("loaded_amount"),
        sum_amount_for(INVALID, DUPLICATE).alias("rejected_amount"),
        sum_amount_for(NOT_SUCCESS, NON_FINANCIAL).alias("filtered_amount"),
    )


def find_layer_discrepancies(
    totals: DataFrame, rejects: DataFrame, fact: DataFrame, late_payments: DataFrame
) -> DataFrame:
    """Find where the written reject and fact layers differ from ``compute_layer_totals`` plus the late payments."""
    expected = totals.selectExpr(
        *TERMINAL_DAY_KEY,
        """stack(2, 'rejects', -invalid_rows - duplicate_rows, -rejected_amount,
                    'fact', -loaded_rows, -loaded_amount) AS (layer, rows, amount)""",
    )
    written_rejects = attempts(rejects).selectExpr(
        *TERMINAL_DAY_KEY, "'rejects'", "1", "transaction_amount"
    )
    written_fact = fact.selectExpr(
        "transaction_date", "terminal_id", "'fact'", "1", "transaction_amount"
    )
    return (
        expected.union(written_rejects)
        .union(written_fact)
        .union(
            late_payments.selectExpr(
                "transaction_date", "terminal_id", "'fact'", "-1", "-transaction_amount"
            )
        )
        .groupBy(*TERMINAL_DAY_KEY, "layer")
        .agg(F.sum("rows").alias("extra_rows"), total("amount").alias("extra_amount"))
        .filter("extra_rows != 0 OR extra_amount != 0")
    )


def match_transactions(landing: DataFrame, fact: DataFrame) -> DataFrame:
    """Compare successful landing rows with fact rows for the delivered dates, giving each transaction a match status."""
    landing_txns = attempts(landing.filter(succeeded())).selectExpr(
        "batch_date AS transaction_date",
        "txid AS transaction_id",
        "transaction_amount",
        "true AS sent",
    )
    fact_txns = fact.filter(
        date_partition_filter(
            "transaction_date", get_distinct_dates(landing, "batch_date")
        )
    )
    is_landing = F.col("sent")
    amount = F.col("transaction_amount")
    match_status = (
        F.when(F.col("fact_rows") == 0, "MISSING_IN_FACT")
        .when(F.col("landing_rows") == 0, "MISSING_IN_LANDING")
        .when(F.col("landing_rows") != F.col("fact_rows"), "COUNT_DIFFERS")
        .when(F.col("landing_amount") != F.col("fact_amount"), "AMOUNT_DIFFERS")
        .otherwise("MATCHED")
    )
    return (
        landing_txns.unionByName(
            fact_txns.selectExpr(
                *TRANSACTION_KEY, "transaction_amount", "false AS sent"
            )
        )
        .dropna(subset=["transaction_id"])
        .groupBy(*TRANSACTION_KEY)
        .agg(
            F.count_if(is_landing).alias("landing_rows"),
            F.count_if(~is_landing).alias("fact_rows"),
            total(F.when(is_landing, amount)).alias("landing_amount"),
            total(F.when(~is_landing, amount)).alias("fact_amount"),
        )
        .withColumn("verdict", match_status)
    )


def match_archive(fact: DataFrame, archive: DataFrame) -> DataFrame:
    """Count matching fact and archive rows per date. Only dates in both tables are compared row by row."""
    combined = fact.select(*FACT.columns, F.lit(False).alias("archived")).unionByName(
        archive.select(*FACT.columns, F.lit(True).alias("archived"))
    )
    fact_dates, archive_dates = map_concurrently(
        fact.sparkSession,
        lambda df: get_distinct_dates(df, "transaction_date"),
        [fact, archive],
    )
    fact_count = F.count_if(~F.col("archived"))
    archive_count = F.count_if("archived")
    matches = (
        combined.filter(
            date_partition_filter(
                "transaction_date", sorted(set(fact_dates) & set(archive_dates))
            )
        )
        .groupBy(*FACT.columns)
        .agg(F.least(fact_count, archive_count).alias("pairs"))
        .groupBy("transaction_date")
        .agg(F.sum("pairs").alias("matched_rows"))
    )
    return (
        combined.groupBy("transaction_date")
        .agg(fact_count.alias("fact_rows"), archive_count.alias("archive_rows"))
        .join(matches, "transaction_date", "left")
        .fillna(0, ["matched_rows"])
        .selectExpr(
            "*",
            "fact_rows - matched_rows AS only_in_fact",
            "archive_rows - matched_rows AS only_in_archive",
        )
        .withColumn(
            "safe_to_drop",
            F.expr("fact_rows > 0 AND only_in_fact = 0 AND only_in_archive = 0"),
        )
    )


def classify_daily_loads(fact: DataFrame, days_around: int = 7) -> DataFrame:
    """Classify each date in the fact table's date range as ``LOST``, ``LOADED_TWICE``, ``THIN`` or ``WHOLE``.

    A date is ``LOADED_TWICE`` if at least a third of its rows repeat an ID. It is ``THIN`` if it has less than
    half of ``usual_transactions``, the median over loaded dates up to ``days_around`` days before or after it.
    """
    txn_date = F.col("transaction_date")
    distinct_id_count = F.count_distinct("transaction_id")
    daily_counts = checkpoint_df(
        fact.groupBy(txn_date).agg(
            F.count("*").alias("row_count"),
            distinct_id_count.alias("transactions"),
            (F.count("transaction_id") - distinct_id_count).alias("repeated_rows"),
        )
    )
    date_spine = fact.sparkSession.range(1).select(
        explode_date_range(*get_date_bounds(daily_counts, txn_date)).alias(
            "transaction_date"
        )
    )
    rolling_medians = (
        daily_counts.withColumn(
            "transaction_date",
            F.explode(F.sequence(txn_date - days_around, txn_date + days_around)),
        )
        .groupBy(txn_date)
        .agg(F.median("transactions").alias("usual_transactions"))
    )
    load_status = (
        F.when(F.col("row_count") == 0, "LOST")
        .when(F.col("repeated_rows") * 3 >= F.col("row_count"), "LOADED_TWICE")
        .when(F.col("transactions") * 2 < F.col("usual_transactions"), "THIN")
        .otherwise("WHOLE")
    )
    filled_counts = date_spine.join(daily_counts, "transaction_date", "left").fillna(0)
    return filled_counts.join(rolling_medians, "transaction_date", "left").withColumn(
        "verdict", load_status
    )


def reconcile_landing_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the gateways' successful transactions against the fact table and classify each discrepancy."""
    return match_transactions(*read_tables(spark, data_dir, LANDING, FACT))


def reconcile_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fact table dates match the archive row for row and are therefore safe to drop."""
    return match_archive(*read_tables(spark, data_dir, FACT, ARCHIVE))


def fact_load_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag fact table dates with missing, duplicate or partial loads that need a backfill or repair."""
    return classify_daily_loads(read_table(spark, data_dir, FACT))
