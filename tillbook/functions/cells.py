"""Strict parsing of CSV fields. Malformed values become null instead of failing the job.

A plain cast is too lenient: it accepts padding, ``1e4``, a date without a time, and even a third
decimal place. The patterns end with ``\\z`` because ``$`` also matches before a trailing newline.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
MONEY_PATTERN = r"\A-?[0-9]{1,12}(?:\.[0-9]{1,2})?\z"
CODE_PATTERN = r"\A-?[0-9]+\z"


def text(col_name: str) -> Column:
    """Return the column with empty strings replaced by null."""
    return F.when(F.col(col_name) != "", F.col(col_name))


def parse_timestamp(col_name: str) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` string as a timestamp without a time zone."""
    return _cast_if_matches(col_name, TIMESTAMP_PATTERN, "timestamp_ntz")


def money(col_name: str) -> Column:
    """Parse an amount as a decimal. With a double, ``NaN`` would pass ``amount > 0`` and corrupt every sum."""
    return _cast_if_matches(col_name, MONEY_PATTERN, "decimal(18,2)")


def code(col_name: str) -> Column:
    """Parse an integer code, such as a transaction type."""
    return _cast_if_matches(col_name, CODE_PATTERN, "bigint")


def phone(col_name: str) -> Column:
    """Strip one trailing ``.0`` from a phone number; it appears when senders store the column as floats."""
    raw_phone = F.col(col_name)
    return F.when(
        raw_phone.endswith(".0"), F.left(raw_phone, F.length(raw_phone) - 2)
    ).when(raw_phone != "", raw_phone)


def _cast_if_matches(col_name: str, pattern: str, data_type: str) -> Column:
    return F.when(F.col(col_name).rlike(pattern), F.col(col_name).try_cast(data_type))
