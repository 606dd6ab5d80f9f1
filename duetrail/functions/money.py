"""Parsing, aggregation and formatting of exact decimal amounts and the ratios derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_number,
    format_string,
    lit,
    try_divide,
    when,
)

MONEY_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"

# Days outstanding are ratios, so they are compared and filtered to this many decimals.
DAYS_DECIMALS = 6


def parse_money(text: Column) -> Column:
    """Parse text such as `-1204.5`, rounding half away from zero to the cent; null if invalid."""
    return when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), text.try_cast(MONEY_TYPE))


def total_or_zero(amount: Column | str) -> Column:
    """Cast the amount to `TOTAL_TYPE`, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str, condition: Column | None = None) -> Column:
    """Aggregate: the exact sum over rows matching `condition`; 0 if there are no values."""
    amount = col(amount) if isinstance(amount, str) else amount
    return total_or_zero(
        F.sum(amount if condition is None else when(condition, amount))
    )


def amount_days(days: Column, amount: Column) -> Column:
    """Multiply an amount by its days outstanding, using exact decimal arithmetic."""
    return (days.cast("int") * amount).cast(TOTAL_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, without rounding; null when the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def weighted_days(weight_col: str = "credit") -> Column:
    """Aggregate: weighted average days, as total `amount_days` divided by total `weight_col`."""
    return safe_divide(total("amount_days"), total(weight_col))


def payment_gap(payment: Column, credited: Column) -> Column:
    """Return the reconciliation difference: the amount received minus the amount credited."""
    return (payment - credited).cast(TOTAL_TYPE)


def days_approx_equal(left: Column, right: Column) -> Column:
    """Check whether two day values are both null or differ by less than 1e-6."""
    return coalesce(F.abs(left - right) < 10.0**-DAYS_DECIMALS, left.eqNullSafe(right))


def format_money(amount: Column) -> Column:
    """Format an amount with two decimals and commas as thousands separators."""
    return format_number(amount, 2)


def format_days(days: Column) -> Column:
    """Format days with two decimals and no thousands separators."""
    return when(days.isNotNull(), format_string("%.2f", days))
