"""Column expressions for monetary amounts, means and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"


def to_money(amount: Column) -> Column:
    """Cast an amount to the decimal type used for all published totals."""
    return amount.cast(MONEY_TYPE)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum, or null if the group has no non-null amounts."""
    return to_money(F.sum(amount))


def money_sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum, or 0 if the group has no non-null amounts."""
    return to_money(coalesce_zero(F.sum(amount)))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0.

    Dividing doubles avoids the six-digit rounding of Spark's decimal division.
    """
    numerator, denominator = (
        F.col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def mean(value: Column | str) -> Column:
    """Return the unrounded mean of a group's non-null values, computed from their exact sum."""
    return safe_divide(F.sum(value), F.count(value))


def rounded_mean(value: str) -> Column:
    """Return the mean of a group's integer or monetary values, rounded half-even to one decimal.

    A double cannot represent a tie such as 100.15, so rounding uses the exact division remainder.
    """
    total = F.sum(F.col(value).cast("decimal(22,2)"))
    count = F.nullif(F.count(value), F.lit(0))
    tenths = F.call_function("div", 10 * F.abs(total), count)
    remainder = 10 * F.abs(total) % count
    should_round_up = (2 * remainder > count) | (
        (2 * remainder == count) & (tenths % 2 == 1)
    )
    return F.signum(total) * (tenths + should_round_up.cast("int")) / 10
