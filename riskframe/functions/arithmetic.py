"""Arithmetic on amounts and day offsets. Nulls propagate unless stated otherwise."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.functions.identifiers import ColumnOrName, as_column

DAYS_PER_BANKING_YEAR = 360


def safe_divide(
    numerator: ColumnOrName, divisor: ColumnOrName, infinite_on_zero: bool = False
) -> Column:
    """Divide, returning null for a zero divisor. With ``infinite_on_zero``, non-zero / 0 gives signed infinity instead."""
    numerator_col = as_column(numerator)
    divisor_col = as_column(divisor)
    quotient = F.try_divide(numerator_col, divisor_col)
    if infinite_on_zero:
        return F.when(
            (divisor_col == 0) & (numerator_col != 0),
            F.signum(numerator_col) * float("inf"),
        ).otherwise(quotient)
    return quotient


def smoothed_ratio(numerator: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return ``numerator / (divisor + 1)``, which is defined even when the divisor is zero."""
    return safe_divide(numerator, as_column(divisor) + 1.0)


def difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return ``left - right``, or null on integer overflow."""
    return F.try_subtract(as_column(left), as_column(right))


def clip_negative(value: ColumnOrName) -> Column:
    """Clip negative values to zero. Unlike ``greatest``, this preserves nulls."""
    column = as_column(value)
    return F.when(column < 0, 0).otherwise(column)


def age_in_years(day_offset: ColumnOrName) -> Column:
    """Convert a past day offset to 360-day years, rounded up: offsets 0, -1, -360 and -361 give 0, 1, 1 and 2."""
    return F.abs(F.floor(as_column(day_offset) / DAYS_PER_BANKING_YEAR)).cast("int")


def days_past_due(due_day: ColumnOrName, paid_day: ColumnOrName) -> Column:
    """Return the number of days a payment was late, or 0 if it was on time or either day is null."""
    return F.greatest(difference(paid_day, due_day), F.lit(0))


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)
