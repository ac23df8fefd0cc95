"""Streaming jobs on successful payments: deduplication, hourly cash totals, and limit alerts.

Each takes a stream of landing rows. Event times are validated against the batch date first, so that
a far-future timestamp cannot advance the watermark and cause valid rows to be dropped.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillbook.functions.clock import as_event_time, hour_start
from tillbook.functions.money import total
from tillbook.functions.statuses import succeeded, is_kyc_unverified
from tillbook.operators.checkpoints import checkpoint_df
from tillbook.operators.lookups import (
    broadcast_if_small,
    code_list,
    with_agent,
    with_area,
    with_customer,
)
from tillbook.plans.customers import UNVERIFIED_LIMIT, find_limit_crossings
from tillbook.plans.landing import (
    attempts,
    filter_positive_amounts,
    filter_within_lateness,
)
from tillbook.plans.liquidity import cash_rollup_aggs, cash_total_aggs
from tillbook.schemas import (
    AGENTS,
    CUSTOMERS,
    GEOGRAPHY,
    LANDING,
    PAYMENT_COLUMNS,
    TRANSACTION_TYPES,
    Table,
)
from tillbook.sources.sandbox import Sandbox
from tillbook.sources.tables import move_keys_first, read_table
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.replay import replay_landing
from tillbook.streaming.sinks import (
    build_foreach_batch_writer,
    enter,
    define_ledger_table,
)

MAX_DAYS_LATE = 2

PAYMENT_DEDUP_COLUMNS = {"txid": "string"} | {
    name: data_type
    for name, data_type in PAYMENT_COLUMNS.items()
    if name != "fee_charged"
}
UNIQUE_PAYMENTS = define_ledger_table(
    "unique_payments",
    "Successful payments, each once.",
    PAYMENT_DEDUP_COLUMNS,
    "event_date",
)

HOURLY_CASH = Table(
    "hourly_cash",
    "Cash paid out and taken in per hour and state.",
    {
        "hour_start": "timestamp_ntz",
        "state": "string",
        "txn_count": "bigint",
        "cash_out": "decimal(38,2)",
        "cash_in": "decimal(38,2)",
        "event_date": "date",
    },
    partition_by=("event_date",),
    is_summary=True,
)
CASH_LEDGER = define_ledger_table(
    "hourly_cash_ledger",
    "Each batch's part of the hourly cash.",
    HOURLY_CASH.columns,
    "event_date",
)

LIMIT_ALERTS = Table(
    "limit_alerts",
    "When each unverified phone crossed the daily limit.",
    {
        "customer_phone": "string",
        "crossed_at": "timestamp_ntz",
        "crossed_amount": "decimal(38,2)",
        "day_amount": "decimal(38,2)",
        "batch_date": "date",
    },
    partition_by=("batch_date",),
)
SPEND_LEDGER = define_ledger_table(
    "customer_spend_ledger",
    "Each batch's amounts per phone and second.",
    {
        "customer_phone": "string",
        "transaction_timestamp": "timestamp_ntz",
        "amount": "decimal(38,2)",
    },
    "batch_date",
)
# A date partition of these tables can be dropped once no more late data can arrive for it.
LEDGERS = (CASH_LEDGER, SPEND_LEDGER)


def keep_unique_payments(
    warehouse: Warehouse, landing: DataFrame, max_days_late: int = MAX_DAYS_LATE
) -> DataStreamWriter:
    """Deduplicate payments, appending the first occurrence of each. Batches must arrive in date order.

    State is retained only while a duplicate could still be accepted: the allowed lateness plus the batch day.
    """
    deduplicated_df = (
        filter_within_lateness(
            _get_successful_payments(landing.filter("txid != ''")), max_days_late
        )
        .select(
            *PAYMENT_DEDUP_COLUMNS,
            as_event_time(F.col("transaction_timestamp")).alias("event_time"),
        )
        .withWatermark("event_time", f"{max_days_late + 1} days")
        .dropDuplicates()
        .select(
            *PAYMENT_DEDUP_COLUMNS,
            F.col("transaction_timestamp").cast("date").alias("event_date"),
        )
    )
    return build_foreach_batch_writer(
        warehouse,
        UNIQUE_PAYMENTS,
        deduplicated_df,
        partial(enter, warehouse, UNIQUE_PAYMENTS),
    )


def keep_hourly_cash(
    warehouse: Warehouse, landing: DataFrame, max_days_late: int = MAX_DAYS_LATE
) -> DataStreamWriter:
    """Maintain cash totals per hour and state, counting late rows in the hour of their event time.

    Each micro-batch is pre-aggregated by terminal before the state lookup, which a streaming join could not do.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        financial_types_df = code_list(warehouse.read(TRANSACTION_TYPES)).filter(
            "is_financial"
        )
        terminal_totals_df = (
            batch_df.join(financial_types_df, "txn_type_id")
            .groupBy("hour_start", "terminal_id")
            .agg(*cash_total_aggs())
        )
        with_geo_id_df = with_agent(
            terminal_totals_df, warehouse.read(AGENTS), "geo_id"
        )
        with_state_df = with_area(with_geo_id_df, warehouse.read(GEOGRAPHY), "state")
        dates = enter(
            warehouse,
            CASH_LEDGER,
            _aggregate_by_hour_and_state(with_state_df),
            batch_id,
        )
        warehouse.replace(
            HOURLY_CASH,
            _aggregate_by_hour_and_state(warehouse.read(CASH_LEDGER, dates)),
        )

    hour_col = hour_start(F.col("transaction_timestamp")).alias("hour_start")
    payments_df = filter_within_lateness(
        filter_positive_amounts(_get_successful_payments(landing)), max_days_late
    )
    with_hour_df = payments_df.select(
        hour_col, "terminal_id", "txn_type_id", "transaction_amount"
    )
    return build_foreach_batch_writer(warehouse, HOURLY_CASH, with_hour_df, write_batch)


def keep_limit_alerts(
    warehouse: Warehouse, landing: DataFrame, limit: int = UNVERIFIED_LIMIT
) -> DataStreamWriter:
    """Maintain one alert per unverified phone and date whose total exceeds the limit.

    Out-of-order rows can change when the limit was crossed, so amounts are stored per second. Each micro-batch
    recomputes alerts only for the unverified phones it contains.
    """
    daily_keys = ["batch_date", "customer_phone"]
    timestamp_keys = [*daily_keys, "transaction_timestamp"]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spend_df = checkpoint_df(
            batch_df.groupBy(*timestamp_keys).agg(
                total("transaction_amount").alias("amount")
            )
        )
        dates = enter(warehouse, SPEND_LEDGER, spend_df, batch_id)
        phones_df = with_customer(
            spend_df.select(*daily_keys).distinct(),
            warehouse.read(CUSTOMERS),
            "kyc_status",
        )
        unverified_df = broadcast_if_small(
            phones_df.filter(is_kyc_unverified()).select(*daily_keys)
        )
        alerts_df = find_limit_crossings(
            warehouse.read(SPEND_LEDGER, dates).join(
                unverified_df, daily_keys, "left_semi"
            ),
            limit,
        )
        warehouse.upsert(LIMIT_ALERTS, alerts_df, unverified_df, dates)

    payments_df = filter_within_lateness(
        filter_positive_amounts(
            _get_successful_payments(landing.filter("custphone != ''"))
        )
    )
    return build_foreach_batch_writer(
        warehouse,
        LIMIT_ALERTS,
        payments_df.select(*timestamp_keys, "transaction_amount"),
        write_batch,
    )


def _get_successful_payments(landing: DataFrame) -> DataFrame:
    return attempts(landing.filter(succeeded()))


def _aggregate_by_hour_and_state(cash_df: DataFrame) -> DataFrame:
    totals_df = cash_df.groupBy("hour_start", "state").agg(*cash_rollup_aggs())
    return totals_df.withColumn("event_date", F.col("hour_start").cast("date"))


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landing table and return the successful payments, deduplicated within and across daily files."""
    warehouse = Sandbox(spark, data_dir)
    columns = [
        "txid",
        "createdat",
        "terminalid",
        "custphone",
        "txntypecode",
        "amount",
        "status",
    ]
    replay_landing(
        warehouse, keep_unique_payments, read_table(spark, data_dir, LANDING), columns
    )
    return warehouse.read(UNIQUE_PAYMENTS).select(*PAYMENT_DEDUP_COLUMNS)


def stream_hourly_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landing table and return hourly cash out and cash in per state."""
    warehouse = Sandbox(
        spark, data_dir, borrowed=[AGENTS, GEOGRAPHY, TRANSACTION_TYPES]
    )
    columns = ["createdat", "terminalid", "txntypecode", "amount", "status"]
    replay_landing(
        warehouse, keep_hourly_cash, read_table(spark, data_dir, LANDING), columns
    )
    return warehouse.read(HOURLY_CASH).drop("event_date")


def stream_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landing table and return the alerts for unverified customers who exceed the daily limit."""
    warehouse = Sandbox(spark, data_dir, borrowed=[CUSTOMERS])
    columns = ["createdat", "custphone", "amount", "status"]
    replay_landing(
        warehouse, keep_limit_alerts, read_table(spark, data_dir, LANDING), columns
    )
    return move_keys_first(warehouse.read(LIMIT_ALERTS), "batch_date")
