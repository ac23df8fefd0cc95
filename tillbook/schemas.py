"""Explicit schemas and storage layouts for the core tables. Readers never use schema inference."""

from dataclasses import dataclass, field


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its columns, their Spark SQL types and its file layout.

    The first partition column is always a date. Each file is sorted by ``cluster_by``. Summary tables have only
    a few rows per date regardless of transaction volume, and are written as one file per date.
    """

    name: str
    description: str
    columns: dict[str, str] = field(repr=False)
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    is_summary: bool = False

    @property
    def folder(self) -> str:
        """The table's file or directory name within the data directory."""
        return f"{self.name}.parquet"

    @property
    def ddl(self) -> str:
        return ddl(self.columns)

    @property
    def stored_order(self) -> list[str]:
        """The column names in catalog order, with the partition columns last."""
        return [name for name in self.columns if name not in self.partition_by] + list(
            self.partition_by
        )

    @property
    def date_column(self) -> str:
        return self.partition_by[0]


def ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


# The fields of a gateway CSV record, in file order.
CELLS = (
    "txid",
    "createdat",
    "terminalid",
    "custphone",
    "txntypecode",
    "amount",
    "fee_charged",
    "status",
)
TEXT_CELLS = dict.fromkeys(CELLS, "string")

# Accepted CSV headers; some gateways name the first field ``txnid``.
HEADERS = tuple(",".join((id_field, *CELLS[1:])) for id_field in ("txid", "txnid"))

LANDING = Table(
    "landing_transactions",
    "The gateways' rows as loaded, one per payment attempt.",
    TEXT_CELLS
    | {"txntypecode": "bigint", "source_file": "string", "batch_date": "date"},
    partition_by=("batch_date",),
)

LANDING_LINES = Table(
    "landing_lines",
    "The text of the files in the landing folder, one row per line and upload.",
    {
        "gateway": "string",
        "file_name": "string",
        "uploaded_at": "timestamp_ntz",
        "line_no": "bigint",
        "line": "string",
    },
)

LANDING_CELLS = Table(
    "landing_cells",
    "The lines of the gateways' files cut into their eight cells, all still text.",
    {"gateway": "string", "file_name": "string"} | TEXT_CELLS | {"batch_date": "date"},
    partition_by=("batch_date",),
)

QUARANTINE = Table(
    "landing_quarantine",
    "Lines that could not be loaded, with the reason. The date is null where a file's name gives none.",
    {
        "gateway": "string",
        "file_name": "string",
        "line_no": "bigint",
        "line": "string",
        "reason": "string",
        "batch_date": "date",
    },
    partition_by=("batch_date",),
)

STAGING = Table(
    "staged_transactions",
    "Successful landing rows with their cells parsed, before validation.",
    LANDING.columns
    | {
        "transaction_timestamp": "timestamp_ntz",
        "customer_phone": "string",
        "transaction_amount": "decimal(18,2)",
        "transaction_fee": "decimal(18,2)",
    },
    partition_by=("batch_date",),
)

REJECTS = Table(
    "rejected_transactions",
    "Successful landing rows that are invalid or duplicate, with all their reasons.",
    LANDING.columns | {"reject_reasons": "string"},
    partition_by=("batch_date",),
)

# Payment attributes, in the sort order used to deduplicate rows with the same ID.
PAYMENT_COLUMNS = {
    "transaction_timestamp": "timestamp_ntz",
    "terminal_id": "string",
    "customer_phone": "string",
    "txn_type_id": "bigint",
    "transaction_amount": "decimal(18,2)",
    "fee_charged": "decimal(18,2)",
}

ENRICHED_COLUMNS = {
    "transaction_id": "string",
    "transaction_timestamp": "timestamp_ntz",
    "agent_name": "string",
    "terminal_id": "string",
    "location_cluster": "string",
    "state": "string",
    "customer_phone": "string",
    "kyc_status": "string",
    "transaction_name": "string",
    "direction": "string",
    "transaction_amount": "decimal(18,2)",
    "fee_charged": "decimal(18,2)",
    "agent_commission": "decimal(18,4)",
}

ENRICHED_STAGING = Table(
    "enriched_transactions",
    "Successful landing rows with every lookup match and the commission, unvalidated.",
    ENRICHED_COLUMNS | {"batch_date": "date"},
    partition_by=("batch_date",),
)

FACT = Table(
    "fact_daily_transactions",
    "One row per successful financial transaction at an agent's terminal.",
    ENRICHED_COLUMNS | {"transaction_date": "date"},
    partition_by=("transaction_date",),
    cluster_by=("terminal_id",),
)

# IDs are reused across days, so a transaction needs this composite key.
TRANSACTION_KEY = ["transaction_date", "transaction_id"]

ARCHIVE = Table(
    "fact_archive",
    "Fact rows past retention, stored by month.",
    FACT.columns | {"archive_month": "date"},
    partition_by=("archive_month",),
    cluster_by=("transaction_date", "terminal_id"),
)

AGENTS = Table(
    "dim_agents",
    "Current agents with their terminal, tier and area.",
    {
        "agent_id": "bigint",
        "agent_name": "string",
        "business_name": "string",
        "terminal_id": "string",
        "tier_level": "string",
        "signup_date": "date",
        "geo_id": "bigint",
    },
)

CUSTOMERS = Table(
    "dim_customers",
    "Current customers with their phone and verification status.",
    {
        "customer_id": "bigint",
        "customer_phone": "string",
        "kyc_status": "string",
        "account_type": "string",
        "registration_date": "date",
    },
)

GEOGRAPHY = Table(
    "dim_geography",
    "Local areas with their location cluster, state and region.",
    {
        "geo_id": "bigint",
        "location_cluster": "string",
        "lga": "string",
        "state": "string",
        "region": "string",
    },
)

TRANSACTION_TYPES = Table(
    "dim_transaction_types",
    "Kinds of payment and the direction in which they move the agent's cash.",
    {
        "txn_type_id": "bigint",
        "txn_name": "string",
        "direction": "string",
        "is_financial": "boolean",
    },
)

# A dimension's first column is its primary key.
DIMENSIONS = (AGENTS, GEOGRAPHY, CUSTOMERS, TRANSACTION_TYPES)

AGENT_SNAPSHOTS = Table(
    "agent_snapshots",
    "Dated full copies of the agents.",
    AGENTS.columns | {"snapshot_date": "date"},
    partition_by=("snapshot_date",),
)

CUSTOMER_SNAPSHOTS = Table(
    "customer_snapshots",
    "Dated full copies of the customers.",
    CUSTOMERS.columns | {"snapshot_date": "date"},
    partition_by=("snapshot_date",),
)

EXECUTION_LOGS = Table(
    "execution_logs",
    "Append-only audit events, one per attempt of a job step and logical date.",
    {
        "run_id": "string",
        "logical_date": "date",
        "task_id": "string",
        "target_table": "string",
        "rows_processed": "bigint",
        "execution_status": "string",
        "created_at": "timestamp_ntz",
    },
)

COMMISSION_RATES = Table(
    "commission_rates",
    "A proposed schedule of commission rates per tier. Nothing is booked by it.",
    {
        "rate_id": "bigint",
        "tier_level": "string",
        "valid_from": "date",
        "commission_rate": "decimal(5,4)",
    },
)

# The tables stored in a data directory.
SNAPSHOTS = (AGENT_SNAPSHOTS, CUSTOMER_SNAPSHOTS)
CORE_TABLES = (
    LANDING,
    LANDING_LINES,
    FACT,
    ARCHIVE,
    *DIMENSIONS,
    *SNAPSHOTS,
    EXECUTION_LOGS,
    COMMISSION_RATES,
)

DETAILS_VIEW = "transaction_details"
ALL_TIME_VIEW = "fact_all_time"
