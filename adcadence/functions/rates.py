"""Monetary types and ratio expressions for ad reporting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adcadence.functions.columns import column

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"


def ratio(numerator: Column | str, denominator: Column | str, scale: int = 1) -> Column:
    """Divide as doubles, returning null for a null operand or a zero denominator."""
    num = column(numerator).cast("double")
    denom = column(denominator).cast("double")
    return F.try_divide(num * scale, denom)


def ratio_or_zero(
    numerator: Column | str, denominator: Column | str, scale: int = 1
) -> Column:
    """Divide as doubles, returning 0 unless the denominator is positive."""
    return F.when(
        column(denominator) > 0, ratio(numerator, denominator, scale)
    ).otherwise(0.0)


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, scale: int = 1
) -> Column:
    """Round the exact quotient of two amounts to two decimal places, half away from zero.

    Doubles cannot represent ties such as 1.005 exactly, and Spark's decimal division applies its
    own rounding, so the hundredths are computed by integer division. Returns null for a null
    operand or a zero denominator.
    """
    num = column(numerator).cast(MONEY_TOTAL)
    denom = F.nullif(column(denominator).cast(MONEY_TOTAL), F.lit(0))
    dividend = F.abs(num) * (200 * scale) + F.abs(denom)
    divisor = F.abs(denom) * 2
    hundredths = (dividend - dividend % divisor) / divisor
    signed = F.when((num < 0) != (denom < 0), -hundredths).otherwise(hundredths)
    return (signed / 100).cast("double")
