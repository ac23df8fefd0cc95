"""Predicates on status columns. Comparisons are exact, and a null status never counts as successful or approved."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def succeeded() -> Column:
    return F.col("status") == "SUCCESS"


def failed() -> Column:
    return F.col("status") == "FAILED"


def has_final_status() -> Column:
    """Return whether the attempt succeeded or failed, excluding pending, reversed and malformed statuses."""
    return F.col("status").isin("SUCCESS", "FAILED")


def is_kyc_unverified() -> Column:
    """Return whether the customer's KYC status is anything other than ``APPROVED``, including null."""
    return ~F.col("kyc_status").eqNullSafe("APPROVED")


def kyc_or_unregistered() -> Column:
    return F.coalesce("kyc_status", F.lit("UNREGISTERED"))
