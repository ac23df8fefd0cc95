"""Validate and deduplicate landing rows, recording why any row is not loaded.

Unsuccessful and non-financial rows are filtered out. Rows that fail a validation rule or repeat an ID are
rejected. Deduplication runs last, so a failed or invalid attempt never displaces a valid one.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.money import safe_divide
from tillbook.functions.naming import gateway_folder, decode_path_segment
from tillbook.functions.statuses import succeeded
from tillbook.operators.checkpoints import checkpoint_df
from tillbook.operators.lookups import code_list
from tillbook.operators.sieves import possible_matches
from tillbook.operators.survivors import first_per_key, flag_first_per_key
from tillbook.plans.landing import (
    PAYMENT_COLUMN_NAMES,
    attempts,
    days_late,
    is_on_batch_date,
    parse_cells,
    filter_positive_amounts,
    build_staging_rows,
    filter_within_lateness,
    select_typed_columns,
)
from tillbook.schemas import LANDING, REJECTS, TRANSACTION_TYPES
from tillbook.sources.tables import read_tables

NOT_SUCCESS, INVALID, NON_FINANCIAL, DUPLICATE, LOADED = OUTCOMES = (
    "NOT_SUCCESS",
    "INVALID",
    "NON_FINANCIAL",
    "DUPLICATE",
    "LOADED",
)
DUPLICATE_REASON = "DUPLICATE_TXID"

# Order rows with the same ID by parsed values, then by raw text, so deduplication is deterministic.
VALUE_SORT_COLUMNS = [
    "transaction_timestamp",
    "terminalid",
    "customer_phone",
    "txntypecode",
    "transaction_amount",
    "transaction_fee",
]
RAW_SORT_COLUMNS = ["custphone", "amount", "fee_charged", "source_file"]


def build_reject_conditions() -> dict[str, Column]:
    """Map each reject reason to its condition on parsed rows joined with their transaction type."""
    return {
        "BAD_AMOUNT": F.col("transaction_amount").isNull(),
        "BAD_TIMESTAMP": F.col("transaction_timestamp").isNull(),
        "MISSING_PHONE": F.col("custphone").isNull(),
        "MISSING_TERMINAL": F.col("terminalid").isNull(),
        "MISSING_TXID": F.col("txid").isNull(),
        "NON_POSITIVE_AMOUNT": F.col("transaction_amount") <= 0,
        "OUT_OF_BATCH": ~is_on_batch_date(),
        "UNKNOWN_TXN_TYPE": F.col("type_listed").isNull(),
    }


def with_transaction_type(parsed: DataFrame, txn_types: DataFrame) -> DataFrame:
    """Add ``is_financial`` and ``type_listed``. Both are null for an unknown type code."""
    type_lookup = code_list(txn_types).selectExpr(
        "txn_type_id AS txntypecode", "is_financial", "true AS type_listed"
    )
    return parsed.join(type_lookup, "txntypecode", "left")


def apply_validation_rules(parsed: DataFrame, txn_types: DataFrame) -> DataFrame:
    """Add each row's reject ``reasons`` and its ``outcome``, which stays null for rows eligible for loading."""
    reasons = F.concat_ws(
        ",",
        *[
            F.when(condition, reason)
            for reason, condition in sorted(build_reject_conditions().items())
        ]
    )
    outcome = (
        F.when(~succeeded().eqNullSafe(True), NOT_SUCCESS)
        .when(F.col("reasons") != "", INVALID)
        .when(~F.col("is_financial").eqNullSafe(True), NON_FINANCIAL)
    )
    validated = with_transaction_type(parsed, txn_types).withColumn("reasons", reasons)
    return validated.select(*parsed.columns, "reasons", outcome.alias("outcome"))


def classify_rows(
    parsed: DataFrame,
    txn_types: DataFrame,
    by_gateway: bool = False,
    is_materialized: bool = False,
) -> DataFrame:
    """Return every parsed row with its reject ``reasons`` and final ``outcome``.

    With ``by_gateway``, a payment sent by several gateways is attributed to the first in name order.
    Set ``is_materialized`` for input read directly from a stored table to shuffle only rows with duplicate IDs.
    """
    gateway = (
        decode_path_segment(gateway_folder(F.col("source_file")))
        if by_gateway
        else F.lit(0)
    )
    validated = apply_validation_rules(parsed, txn_types).withColumn("gateway", gateway)
    order_by = [*VALUE_SORT_COLUMNS, "gateway", *RAW_SORT_COLUMNS]
    flagged = flag_first_per_key(
        validated,
        ["batch_date", "txid"],
        order_by,
        "is_first",
        F.col("outcome").isNull(),
        is_materialized,
    )
    outcome = F.coalesce(
        "outcome", F.when(F.col("is_first"), LOADED).otherwise(DUPLICATE)
    )
    return flagged.withColumn("outcome", outcome).drop("is_first", "gateway")


def rejected(classified: DataFrame) -> DataFrame:
    """Select the invalid and duplicate rows for the reject table."""
    reasons = F.when(F.col("outcome") == DUPLICATE, DUPLICATE_REASON).otherwise(
        F.col("reasons")
    )
    rejects = classified.filter(F.col("outcome").isin(INVALID, DUPLICATE))
    return rejects.withColumn("reject_reasons", reasons).select(*REJECTS.columns)


def select_accepted_rows(classified: DataFrame) -> DataFrame:
    """Select ``batch_date``, ``txid`` and ``PAYMENT_COLUMN_NAMES`` from the rows accepted for the fact table."""
    return select_typed_columns(classified.filter(F.col("outcome") == LOADED)).select(
        "batch_date", "txid", *PAYMENT_COLUMN_NAMES
    )


def clear_unused_cells(classified: DataFrame) -> DataFrame:
    """Shrink loaded rows by nulling raw columns, without affecting ``rejected`` or ``select_accepted_rows``."""
    unused_columns = (
        "createdat",
        "custphone",
        "amount",
        "fee_charged",
        "status",
        "source_file",
    )
    return classified.withColumns(
        {
            name: F.when(F.col("outcome") != LOADED, F.col(name))
            for name in unused_columns
        }
    )


def filter_valid_payments(landing: DataFrame, txn_types: DataFrame) -> DataFrame:
    """Keep successful financial attempts that have an ID, a terminal, a phone and a positive amount."""
    financial_types = code_list(txn_types).filter("is_financial").select("txn_type_id")
    complete_rows = landing.filter(succeeded()).filter(
        "txid != '' AND terminalid != '' AND custphone != ''"
    )
    return filter_positive_amounts(attempts(complete_rows)).join(
        financial_types, "txn_type_id", "left_semi"
    )


def get_clean_transactions(landing: DataFrame, txn_types: DataFrame) -> DataFrame:
    """Return the same rows as ``select_accepted_rows`` with a smaller shuffle, for when rejects are not needed."""
    return first_per_key(
        filter_within_lateness(filter_valid_payments(landing, txn_types)),
        ["batch_date", "txid"],
        PAYMENT_COLUMN_NAMES,
    )


def find_late_transactions(
    landing: DataFrame, txn_types: DataFrame, max_days_late: int = 7
) -> DataFrame:
    """Find valid late-arriving payments missing from their own batch, keyed by their original ``transaction_date``.

    Nearly all rows are on time, and those are not shuffled.
    """
    dedup_keys = ["transaction_date", "txid"]
    event_date = F.col("transaction_timestamp").cast("date")
    out_of_batch = landing.filter(
        ~F.col("createdat").startswith(F.col("batch_date").cast("string"))
    )
    late_payments = filter_within_lateness(
        filter_valid_payments(out_of_batch, txn_types), max_days_late
    )
    late_payments = late_payments.withColumns(
        {"transaction_date": event_date, "days_late": days_late()}
    )
    return exclude_on_time_payments(
        checkpoint_df(
            first_per_key(
                late_payments, dedup_keys, [*PAYMENT_COLUMN_NAMES, "days_late"]
            )
        ),
        landing,
        txn_types,
    )


def exclude_on_time_payments(
    payments: DataFrame, landing: DataFrame, txn_types: DataFrame
) -> DataFrame:
    """Drop payments whose ``txid`` matches a valid, on-time row in the batch for their ``transaction_date``.

    Landing rows are prefiltered by ID before parsing. ``payments`` is read twice.
    """
    join_keys = ["transaction_date", "txid"]
    batch_keys = ["batch_date", "txid"]
    candidates = possible_matches(
        landing, payments.select(*join_keys).toDF(*batch_keys), batch_keys
    )
    on_time = (
        filter_within_lateness(filter_valid_payments(candidates, txn_types))
        .select(*batch_keys)
        .toDF(*join_keys)
        .distinct()
    )
    return payments.join(on_time, join_keys, "left_anti")


def count_rejects_by_reason(landing: DataFrame, txn_types: DataFrame) -> DataFrame:
    """Count rejects per date and reason. Duplicates are only counted, so no row has to be ranked."""
    eligible_id = F.when(F.col("outcome").isNull(), F.col("txid")).alias("contested_id")
    reasons = F.when(F.col("contested_id").isNotNull(), DUPLICATE_REASON).otherwise(
        F.col("reasons")
    )
    counts_by_reason_set = (
        apply_validation_rules(build_staging_rows(landing), txn_types)
        .groupBy("batch_date", "reasons", eligible_id)
        .count()
        .groupBy("batch_date", reasons.alias("reasons"))
        .agg(
            F.sum("count").alias("staged"),
            (F.sum("count") - F.count("contested_id")).alias("rejected"),
        )
        .withColumn("staged", F.sum("staged").over(Window.partitionBy("batch_date")))
    )
    sole_reason_count = F.when(
        F.col("reasons") == F.col("reason"), F.col("rejected")
    ).otherwise(0)
    return (
        counts_by_reason_set.filter("reasons != '' AND rejected > 0")
        .withColumn("reason", F.explode(F.split("reasons", ",")))
        .groupBy("batch_date", "reason")
        .agg(
            F.sum("rejected").alias("rejected_rows"),
            F.sum(sole_reason_count).alias("sole_reason_rows"),
            safe_divide(F.sum("rejected"), F.max("staged")).alias("staged_share"),
        )
    )


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every landing row with its failed validation rules and its outcome."""
    landing, txn_types = read_tables(spark, data_dir, LANDING, TRANSACTION_TYPES)
    return classify_rows(parse_cells(landing), txn_types).select(
        *LANDING.columns, "reasons", "outcome"
    )


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the successful rows that are rejected, per date and reason."""
    return count_rejects_by_reason(
        *read_tables(spark, data_dir, LANDING, TRANSACTION_TYPES)
    )
