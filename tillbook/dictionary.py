"""Data dictionary for the core tables. A column name has the same meaning in every table."""

from typing import NamedTuple


class ColumnDefinition(NamedTuple):
    description: str
    tag: str


KEY = "key"
PERSONAL = "personal"
MONEY = "money"
TIME = "time"
CATEGORY = "category"
PLACE = "place"
LOAD = "load"

COLUMN_DEFINITIONS = {
    "txid": ColumnDefinition(
        "Payment id as the gateway sent it; it recurs on other dates.", KEY
    ),
    "createdat": ColumnDefinition(
        "Time of the attempt as text, well-formed as yyyy-MM-dd HH:mm:ss.", TIME
    ),
    "terminalid": ColumnDefinition("Terminal as the gateway sent it.", KEY),
    "custphone": ColumnDefinition(
        "Customer phone as the gateway sent it, often with a trailing .0.", PERSONAL
    ),
    "txntypecode": ColumnDefinition("Transaction type as the gateway sent it.", KEY),
    "amount": ColumnDefinition("Amount of the payment as text.", MONEY),
    "fee_charged": ColumnDefinition("Fee that the customer paid.", MONEY),
    "status": ColumnDefinition(
        "Outcome of the attempt; only SUCCESS is booked.", CATEGORY
    ),
    "source_file": ColumnDefinition("File that delivered the row.", LOAD),
    "batch_date": ColumnDefinition(
        "Logical date of the file that delivered the row.", LOAD
    ),
    "gateway": ColumnDefinition(
        "Sender of the file, which is its subfolder in the landing folder.", LOAD
    ),
    "file_name": ColumnDefinition("Name that the file was uploaded under.", LOAD),
    "uploaded_at": ColumnDefinition(
        "When the file came; a later upload of the same name replaces it.", LOAD
    ),
    "line_no": ColumnDefinition(
        "Number of the line in its file; the header is line 1.", LOAD
    ),
    "line": ColumnDefinition(
        "Text of the line, which holds a customer's phone among its cells.", PERSONAL
    ),
    "reject_reasons": ColumnDefinition(
        "All validation rules that the row breaks, separated by commas.", LOAD
    ),
    "transaction_id": ColumnDefinition(
        "Payment id; with the date it identifies a transaction.", KEY
    ),
    "transaction_timestamp": ColumnDefinition(
        "Wall-clock time of the payment, without a zone.", TIME
    ),
    "transaction_date": ColumnDefinition("Date that the payment is booked on.", TIME),
    "transaction_name": ColumnDefinition(
        "Name of the transaction type when the row was loaded.", CATEGORY
    ),
    "transaction_amount": ColumnDefinition("Amount of the payment.", MONEY),
    "agent_commission": ColumnDefinition("The agent's share of the fee.", MONEY),
    "archive_month": ColumnDefinition(
        "First day of the month that the row is archived under.", LOAD
    ),
    "agent_id": ColumnDefinition("Number of the agent.", KEY),
    "agent_name": ColumnDefinition("Name of the agent.", PERSONAL),
    "business_name": ColumnDefinition("Name of the agent's shop.", PERSONAL),
    "terminal_id": ColumnDefinition("Point-of-sale terminal.", KEY),
    "tier_level": ColumnDefinition(
        "Commission tier: Bronze, Silver or Gold.", CATEGORY
    ),
    "signup_date": ColumnDefinition("Date on which the agent joined.", TIME),
    "customer_id": ColumnDefinition("Number of the customer.", KEY),
    "customer_phone": ColumnDefinition(
        "Customer phone; an identifier, never a number.", PERSONAL
    ),
    "kyc_status": ColumnDefinition(
        "Identity check: APPROVED, PENDING or UNREGISTERED.", PERSONAL
    ),
    "account_type": ColumnDefinition("SAVINGS or CURRENT.", CATEGORY),
    "registration_date": ColumnDefinition(
        "Date on which the customer registered.", TIME
    ),
    "snapshot_date": ColumnDefinition(
        "Date of the full copy that holds the record.", LOAD
    ),
    "geo_id": ColumnDefinition("Number of the local area.", KEY),
    "location_cluster": ColumnDefinition(
        "Short name of the local area; not unique across states.", PLACE
    ),
    "lga": ColumnDefinition("Name of the local area.", PLACE),
    "state": ColumnDefinition("State of the local area.", PLACE),
    "region": ColumnDefinition("Region of the state.", PLACE),
    "txn_type_id": ColumnDefinition("Number of the transaction type.", KEY),
    "txn_name": ColumnDefinition("Name of the transaction type.", CATEGORY),
    "direction": ColumnDefinition(
        "OUT if the agent pays cash out, IN if the agent takes it in.", CATEGORY
    ),
    "is_financial": ColumnDefinition(
        "Whether the type moves money; only such types are booked.", CATEGORY
    ),
    "rate_id": ColumnDefinition(
        "Number of the rate; of two for one tier and date, the higher is the correction.",
        KEY,
    ),
    "valid_from": ColumnDefinition("First day on which the record holds.", TIME),
    "commission_rate": ColumnDefinition(
        "The agent's share of the fee, from 0 to 1.", MONEY
    ),
    "run_id": ColumnDefinition("Run of a job.", KEY),
    "logical_date": ColumnDefinition("Date that the run works on.", LOAD),
    "task_id": ColumnDefinition("Step of the job.", LOAD),
    "target_table": ColumnDefinition("Table that the step writes or checks.", LOAD),
    "rows_processed": ColumnDefinition("Rows that the step wrote or checked.", LOAD),
    "execution_status": ColumnDefinition("SUCCESS, RETRY or FAILED.", LOAD),
    "created_at": ColumnDefinition("When the attempt of the step ended.", TIME),
}
