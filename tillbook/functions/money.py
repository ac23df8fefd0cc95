"""Fees, commissions and exact totals. Amounts use decimal types, so totals do not depend on row order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The agent's share of every fee.
COMMISSION_RATE = Decimal("0.70")

# The fee schedule by transaction type: a rate with a cap, or a flat fee. Other types are free.
PERCENTAGE_FEES = {101: (Decimal("0.005"), 500), 102: (Decimal("0.01"), 1000)}
FLAT_FEES = {103: 100}


def commission(fee: Column) -> Column:
    """Return the agent's share of a fee, unrounded."""
    return fee * F.lit(COMMISSION_RATE)


def scheduled_fee(type_code: Column, amount: Column) -> Column:
    """Compute the exact fee from the fee schedule, then round it half up."""
    fee_cases = [
        F.when(type_code == code, F.least(amount * F.lit(rate), F.lit(cap)))
        for code, (rate, cap) in PERCENTAGE_FEES.items()
    ]
    fee_cases += [
        F.when(type_code == code, F.lit(fee)) for code, fee in FLAT_FEES.items()
    ]
    return F.round(F.coalesce(*fee_cases, F.lit(0)), 2).cast("decimal(18,2)")


def amount_or_zero(amount: Column | str, scale: int = 2) -> Column:
    """Cast the amount to a maximum-precision decimal, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(f"decimal(38,{scale})")


def total(amount: Column | str, scale: int = 2) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return amount_or_zero(F.sum(amount), scale)


def amount_for_direction(direction: str) -> Column:
    """Return ``transaction_amount`` for rows with the given cash direction (``IN`` or ``OUT``), otherwise null."""
    return F.when(F.col("direction") == direction, F.col("transaction_amount"))


def payout() -> Column:
    """Return the signed cash outflow: the amount for ``OUT`` rows and the negated amount for ``IN`` rows."""
    return F.coalesce(amount_for_direction("OUT"), -amount_for_direction("IN"))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
