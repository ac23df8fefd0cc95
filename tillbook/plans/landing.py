"""Parse raw landing rows into typed columns and deduplicate them to one row per transaction."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import cells
from tillbook.functions.clock import month_start
from tillbook.functions.naming import date_token
from tillbook.functions.statuses import succeeded
from tillbook.operators.survivors import first_per_key
from tillbook.schemas import CELLS, LANDING, PAYMENT_COLUMNS
from tillbook.sources.tables import read_table

PAYMENT_COLUMN_NAMES = list(PAYMENT_COLUMNS)


def parse_cells(landing: DataFrame) -> DataFrame:
    """Convert empty raw values to null and add parsed columns alongside the raw ones."""
    return landing.withColumns(
        {name: cells.text(name) for name in CELLS if name != "txntypecode"}
        | {
            "transaction_timestamp": cells.parse_timestamp("createdat"),
            "customer_phone": cells.phone("custphone"),
            "transaction_amount": cells.money("amount"),
            "transaction_fee": cells.money("fee_charged"),
        }
    )


def build_staging_rows(landing: DataFrame) -> DataFrame:
    """Filter to successful landing rows and parse their raw columns."""
    return parse_cells(landing.filter(succeeded()))


def select_typed_columns(parsed: DataFrame) -> DataFrame:
    """Drop the raw columns that have been parsed and apply the warehouse column names."""
    return parsed.drop(
        "createdat", "custphone", "amount", "fee_charged"
    ).withColumnsRenamed(
        {
            "terminalid": "terminal_id",
            "txntypecode": "txn_type_id",
            "transaction_fee": "fee_charged",
        }
    )


def attempts(landing: DataFrame) -> DataFrame:
    """Parse each landing row into ``txid``, ``PAYMENT_COLUMN_NAMES``, ``status``, ``source_file`` and ``batch_date``."""
    return select_typed_columns(parse_cells(landing))


def days_late() -> Column:
    """Return the days from an attempt's event date to its batch date, or null if its timestamp is unparseable."""
    return F.datediff("batch_date", F.col("transaction_timestamp").cast("date"))


def is_on_batch_date() -> Column:
    return days_late() == 0


def filter_within_lateness(df: DataFrame, max_days_late: int = 0) -> DataFrame:
    """Keep attempts with a valid timestamp on the batch date or at most ``max_days_late`` days before it."""
    return _with_pushdown_barrier(df, "transaction_timestamp").filter(
        days_late().between(0, max_days_late)
    )


def filter_positive_amounts(df: DataFrame) -> DataFrame:
    """Keep attempts with a valid, positive amount."""
    return _with_pushdown_barrier(df, "transaction_amount").filter(
        F.col("transaction_amount") > 0
    )


def with_partition_columns(landing: DataFrame) -> DataFrame:
    """Return every attempt with its event date, event month and the date token used in its batch's table names."""
    event_date = F.col("transaction_timestamp").cast("date")
    return attempts(landing).select(
        F.col("txid").alias("transaction_id"),
        *PAYMENT_COLUMN_NAMES,
        "status",
        "batch_date",
        event_date.alias("event_date"),
        month_start(event_date).alias("event_month"),
        date_token(F.col("batch_date")).alias("date_token"),
    )


def deduplicate_landing(landing: DataFrame) -> DataFrame:
    """Keep the first successful row per batch date and id, with counts of ``copies`` and distinct ``versions``.

    Multiple copies of one version are duplicate deliveries; multiple versions mean that the id was reused.
    """
    dedup_keys = ["batch_date", "txid"]
    attempts_with_id = attempts(landing.filter(succeeded())).dropna(subset=["txid"])
    version_counts = attempts_with_id.groupBy(
        *dedup_keys, *PAYMENT_COLUMN_NAMES
    ).count()
    return first_per_key(
        version_counts,
        dedup_keys,
        PAYMENT_COLUMN_NAMES,
        copies=F.sum("count"),
        versions=F.count("*"),
    )


def _with_pushdown_barrier(df: DataFrame, column_name: str) -> DataFrame:
    """Block predicate pushdown with a generator, so Spark does not inline the column's expression in every filter."""
    return df.withColumn(column_name, F.explode(F.array(column_name)))


def typed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw landing text into typed columns; malformed values become null instead of failing the job."""
    return with_partition_columns(read_table(spark, data_dir, LANDING))


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per transaction, distinguishing duplicate deliveries from id conflicts."""
    return deduplicate_landing(read_table(spark, data_dir, LANDING))
