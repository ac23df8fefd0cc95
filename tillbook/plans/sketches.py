"""Approximate aggregations. Tasks exchange fixed-size sketches instead of raw values, which keeps shuffles small."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.clock import transaction_month
from tillbook.plans.landing import attempts
from tillbook.schemas import FACT, LANDING
from tillbook.sources.tables import read_table

# 2^14 registers keep the standard error of a distinct count below 1%.
REGISTER_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Enough counters to keep the error of a frequency estimate below 0.1% of the total row count.
COUNTERS = 3_000


def build_customer_sketches(fact: DataFrame) -> DataFrame:
    """Compute the payment count and a HyperLogLog sketch of customer phones per date and state."""
    sketch = F.hll_sketch_agg(F.xxhash64("customer_phone"), REGISTER_BITS)
    payments = fact.filter(F.col("customer_phone").isNotNull())
    return payments.groupBy("transaction_date", "state").agg(
        F.count("*").alias("txn_count"), sketch.alias("phones")
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Merge the daily sketches to estimate distinct customers per month and state, per month, and overall."""
    rollup_level = F.get(F.lit(["state", "month", "all"]), F.bit_count(F.grouping_id()))
    return (
        sketches.select(transaction_month(), "state", "txn_count", "phones")
        .rollup("transaction_month", "state")
        .agg(
            rollup_level.alias("level"),
            F.sum("txn_count").alias("txn_count"),
            F.hll_sketch_estimate(F.hll_union_agg("phones")).alias("customers"),
        )
        .select("level", "transaction_month", "state", "txn_count", "customers")
    )


def estimate_amount_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of positive amounts per month and transaction type."""
    estimates = F.percentile_approx(
        "transaction_amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        fact.filter("transaction_amount > 0")
        .groupBy(transaction_month(), "transaction_name")
        .agg(
            F.count("*").alias("txn_count"),
            F.min("transaction_amount").alias("min_amount"),
            F.max("transaction_amount").alias("max_amount"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def find_heavy_hitters(landing: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find terminals and phones in at least ``min_share`` of a day's rows. May include some just below that share."""
    threshold = 0.75 * min_share
    top_k = int(1 / threshold) + 1
    num_counters = max(COUNTERS, 20 * top_k)
    top_k_aggs = [
        F.expr(
            f"approx_top_k({column}, {top_k}, {num_counters}) FILTER (WHERE {column} != '') AS {key_kind}"
        )
        for key_kind, column in (
            ("terminal", "terminal_id"),
            ("phone", "customer_phone"),
        )
    ]
    return (
        attempts(landing)
        .groupBy("batch_date")
        .agg(F.count("*").alias("day_rows"), *top_k_aggs)
        .unpivot(["batch_date", "day_rows"], None, "key_kind", "frequent")
        .selectExpr("*", "inline(frequent) AS (key_value, estimated_rows)")
        .filter(F.col("estimated_rows") >= F.col("day_rows") * threshold)
        .select("batch_date", "key_kind", "key_value", "day_rows", "estimated_rows")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per month and transaction type, for setting limits and range checks."""
    return estimate_amount_quantiles(read_table(spark, data_dir, FACT))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terminals and phones that dominate a day's traffic, e.g. due to a traffic spike or a placeholder phone."""
    return find_heavy_hitters(read_table(spark, data_dir, LANDING))
