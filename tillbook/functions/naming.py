"""Naming rules for landing files, daily tables, terminals and location clusters."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

FILES_PER_DAY = 3
LANDING_FILE_PATTERN = rf"\Alnd_(?!0000)([0-9]{{4}})([0-9]{{2}})([0-9]{{2}})(?:_([1-{FILES_PER_DAY}]))?\.csv\z"
SAFE_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9._-]{0,99}\z"
ENCODED_PREFIX_BYTES = 20

BAD_FILE_NAME = "BAD_FILE_NAME"
BAD_HEADER = "BAD_HEADER"
MALFORMED_LINE = "MALFORMED_LINE"

TERMINAL_PREFIX, TERMINAL_OFFSET = "TERM-", 6000
CLUSTER_PREFIX, CLUSTER_LETTERS = "Cluster_", 6


def date_token(day: Column) -> Column:
    """Format a date as ``yyyyMMdd``."""
    return F.translate(day.cast("string"), "-", "")


def daily_name(prefix: Column | str, day: Column) -> Column:
    """Build a date-suffixed name such as ``lnd_20260701``."""
    return F.concat(F.lit(prefix), date_token(day))


def landing_file_name(day: date, file_number: int) -> str:
    return f"lnd_{day:%Y%m%d}_{file_number}.csv"


def landing_file_date(file_name: Column) -> Column:
    """Extract the date from ``lnd_YYYYMMDD.csv`` or ``lnd_YYYYMMDD_N.csv``; return null for any other name."""
    iso_date = F.regexp_replace(file_name, LANDING_FILE_PATTERN, "$1-$2-$3")
    return F.when(file_name.rlike(LANDING_FILE_PATTERN), iso_date.try_cast("date"))


def landing_file_number(file_name: Column) -> Column:
    """Extract N from ``lnd_YYYYMMDD_N.csv``; return null for a single, unnumbered daily file."""
    return F.nullif(
        F.regexp_extract(file_name, LANDING_FILE_PATTERN, 4), F.lit("")
    ).cast("int")


def file_rejection_reason(has_header: Column) -> Column:
    """Return the file-level rejection reason, or null if accepted. Requires ``batch_date`` from the file name."""
    return F.when(F.col("batch_date").isNull(), BAD_FILE_NAME).when(
        ~has_header.eqNullSafe(True), BAD_HEADER
    )


def terminal_for(agent_id: Column) -> Column:
    """Derive the terminal ID from the agent ID using the numbering rule."""
    terminal_number = agent_id.cast("decimal(20,0)") + TERMINAL_OFFSET
    return F.concat(F.lit(TERMINAL_PREFIX), terminal_number.cast("string"))


def cluster_for(area_name: Column) -> Column:
    """Build the cluster name from the start of the uppercased area name, ignoring spaces, slashes and hyphens."""
    normalized_name = F.translate(F.upper(area_name), " /-", "")
    return F.concat(
        F.lit(CLUSTER_PREFIX), F.substring(normalized_name, 1, CLUSTER_LETTERS)
    )


def encode_path_segment(name: Column) -> Column:
    """Encode any string as a single, non-hidden path segment to prevent path traversal.

    An unsafe name is encoded as a tilde, its leading bytes in hexadecimal, a zero byte and its hash.
    """
    hex_prefix = F.hex(F.substring(name.cast("binary"), 1, ENCODED_PREFIX_BYTES))
    encoded_name = F.concat(F.lit("~"), hex_prefix, F.lit("00"), F.sha2(name, 224))
    return F.when(name.rlike(SAFE_NAME_PATTERN), name).otherwise(encoded_name)


def decode_path_segment(segment: Column) -> Column:
    """Decode the output of ``encode_path_segment`` into bytes that preserve the sort order of the name prefixes."""
    return F.when(
        segment.startswith("~"), F.unhex(F.substr(segment, F.lit(2)))
    ).otherwise(segment.cast("binary"))


def gateway_folder(source_file: Column) -> Column:
    """Extract the gateway from ``gateway/name``; return an empty string if the path has no folder."""
    return F.left(source_file, F.instr(source_file, "/") - 1)
