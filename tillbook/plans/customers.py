"""KYC reports: transaction patterns by KYC status, and limit breaches by unverified customers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.clock import timestamp_matches_date
from tillbook.functions.money import amount_or_zero, safe_divide, total
from tillbook.functions.statuses import kyc_or_unregistered, is_kyc_unverified
from tillbook.operators.lookups import with_customer
from tillbook.operators.ordered import with_running_totals
from tillbook.schemas import CUSTOMERS, FACT
from tillbook.sources.tables import read_table, read_tables

UNVERIFIED_LIMIT = 50_000


def summarize_by_kyc_status(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate transactions by KYC status, account type and transaction type.

    ``customer_matched`` distinguishes UNREGISTERED customers from phones missing from the customer dimension.
    """
    per_phone = fact.groupBy(
        "customer_phone", kyc_or_unregistered().alias("kyc_status"), "transaction_name"
    ).agg(
        F.count("*").alias("txn_count"),
        F.count("transaction_amount").alias("amounts"),
        F.sum("transaction_amount").alias("total_amount"),
        F.max("transaction_amount").alias("max_amount"),
    )
    is_matched = F.col("customer_id").isNotNull().alias("customer_matched")
    return (
        with_customer(per_phone, customers, "account_type")
        .groupBy("kyc_status", is_matched, "account_type", "transaction_name")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            F.count("customer_phone").alias("customers"),
            total("total_amount").alias("total_amount"),
            safe_divide(F.sum("total_amount"), F.sum("amounts")).alias("mean_amount"),
            F.max("max_amount").alias("max_amount"),
        )
    )


def filter_unverified_payments(fact: DataFrame) -> DataFrame:
    """Keep positive payments from phones that were unverified at load time."""
    return fact.filter(
        F.col("customer_phone").isNotNull()
        & (F.col("transaction_amount") > 0)
        & is_kyc_unverified()
    )


def find_daily_limit_breaches(
    fact: DataFrame, limit: int = UNVERIFIED_LIMIT
) -> DataFrame:
    """Find the dates on which an unverified phone's combined inbound and outbound payments exceed the limit."""
    return (
        filter_unverified_payments(fact)
        .groupBy("transaction_date", "customer_phone")
        .agg(
            F.count("*").alias("txn_count"),
            F.count_distinct("terminal_id").alias("terminals"),
            total("transaction_amount").alias("total_amount"),
            F.max("transaction_amount").alias("max_amount"),
        )
        .withColumn("excess", F.col("total_amount") - limit)
        .filter("excess > 0")
    )


def find_rolling_limit_breaches(
    fact: DataFrame, limit: int = UNVERIFIED_LIMIT
) -> DataFrame:
    """Find the payment timestamps at which an unverified phone's rolling 24-hour total exceeds the limit.

    A sliding window frame would re-aggregate a high-volume phone's last 24 hours for every payment. Instead,
    each payment emits a positive delta at its timestamp and a negative delta when it expires a day later, so
    the total becomes a running sum. The payments' epoch days are summed the same way: that sum is below the
    payment count times the current epoch day only if the window contains a payment from before midnight.
    """
    phone_column = "customer_phone"
    event_time = F.col("transaction_timestamp")
    sign = F.col("sign")
    expires_at = event_time + F.make_dt_interval(days=F.lit(1))
    deltas = (
        filter_unverified_payments(fact)
        .filter(timestamp_matches_date())
        .withColumn("sign", F.explode(F.lit([1, -1])))
        .groupBy(
            phone_column,
            F.when(sign > 0, event_time)
            .otherwise(expires_at)
            .alias("transaction_timestamp"),
        )
        .agg(
            F.some(sign > 0).alias("is_payment"),
            F.sum(sign).alias("count"),
            F.sum(sign * F.col("transaction_amount")).alias("amount"),
            F.sum(sign * F.unix_date("transaction_date")).alias("days"),
        )
    )
    totals = {f"rolling_{name}": F.col(name) for name in ("count", "amount", "days")}
    spans_midnight = F.col("rolling_days") < F.col("rolling_count") * F.unix_date(
        event_time.cast("date")
    )
    return (
        with_running_totals(
            deltas,
            [phone_column],
            [event_time],
            totals,
            made_from=fact.dropna(subset=[phone_column]),
        )
        .filter(F.col("is_payment") & (F.col("rolling_amount") > limit))
        .withColumns(
            {
                "rolling_amount": amount_or_zero("rolling_amount"),
                "spans_midnight": spans_midnight,
            }
        )
        .select(
            phone_column,
            event_time,
            "rolling_count",
            "rolling_amount",
            "spans_midnight",
        )
    )


def find_limit_crossings(spend: DataFrame, limit: int = UNVERIFIED_LIMIT) -> DataFrame:
    """Find when each phone first exceeded the limit on each batch date, given its ``amount`` per second."""
    daily_keys = ["batch_date", "customer_phone"]
    return (
        spend.withColumn(
            "spent",
            F.sum("amount").over(
                Window.partitionBy(*daily_keys).orderBy("transaction_timestamp")
            ),
        )
        .filter(F.col("spent") > limit)
        .groupBy(*daily_keys)
        .agg(
            F.min("transaction_timestamp").alias("crossed_at"),
            F.min("spent").alias("crossed_amount"),
            F.max("spent").alias("day_amount"),
        )
    )


def kyc_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transaction patterns by KYC status, account type and transaction type."""
    return summarize_by_kyc_status(*read_tables(spark, data_dir, FACT, CUSTOMERS))


def unverified_over_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unverified customers who exceeded the limit within one calendar day."""
    return find_daily_limit_breaches(read_table(spark, data_dir, FACT))


def unverified_rolling_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unverified customers who exceeded the limit in any 24-hour window, including across midnight."""
    return find_rolling_limit_breaches(read_table(spark, data_dir, FACT))
