"""Date helpers. Date sets are safe to collect and broadcast: their size depends on the date range, not row count."""

from collections.abc import Sequence
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def get_distinct_dates(df: DataFrame, day: Column | str) -> list[date | None]:
    """Return the sorted distinct dates, with ``None`` last if any date is null."""
    return sorted(
        (row[0] for row in df.select(day).distinct().collect()),
        key=lambda value: value or date.max,
    )


def count_rows_by_date(df: DataFrame, day: Column | str) -> dict[date, int]:
    return dict(df.groupBy(day).count().collect())


def get_date_bounds(
    df: DataFrame, day: Column | str
) -> tuple[date | None, date | None]:
    """Return the minimum and maximum date, or ``(None, None)`` for an empty DataFrame."""
    return tuple(df.agg(F.min(day), F.max(day)).first())


def date_range(start: date, end: date) -> list[date]:
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


def add_months(day: date, months: int) -> date:
    """Shift a date by ``months``, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    next_month_start = date(year + (month + 1) // 12, (month + 1) % 12 + 1, 1)
    return date(year, month + 1, min(day.day, (next_month_start - timedelta(1)).day))


def date_literal(day: date | None) -> str:
    return f"DATE '{day.isoformat()}'" if day else "NULL"


def create_date_df(spark: SparkSession, **columns: Sequence[date | None]) -> DataFrame:
    """Create a DataFrame with one date column per keyword argument."""
    return spark.createDataFrame(
        pa.table(
            {name: pa.array(dates, pa.date32()) for name, dates in columns.items()}
        )
    )


def explode_dates(dates: Sequence[date]) -> Column:
    """Explode each row into one row per date in ``dates``."""
    return F.explode(
        F.expr(f"CAST(array({_format_date_literals(dates)}) AS array<date>)")
    )


def explode_date_range(start: date | None, end: date | None) -> Column:
    """Explode each row into one row per date from ``start`` to ``end``, inclusive."""
    return F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date")))


def date_partition_filter(date_column: str, dates: Sequence[date | None]) -> Column:
    """Build a date predicate that supports partition pruning. ``None`` in ``dates`` matches null dates."""
    in_dates = (
        F.expr(f"`{date_column}` IN ({_format_date_literals(dates)})")
        if dates
        else F.lit(False)
    )
    return in_dates | F.col(date_column).isNull() if None in dates else in_dates


def _format_date_literals(dates: Sequence[date | None]) -> str:
    return ", ".join(map(date_literal, dates))
