"""The catalog's rounding rules, which Spark's ``round`` and ``bround`` do not reproduce."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_binary(value: Column, decimal_places: int) -> Column:
    """Round a double by scaling it, rounding half to even, and scaling back.

    ``bround`` uses the decimal representation instead: it rounds 1003/2000 to 0.502, whereas this returns 0.501.
    """
    scale = float(10**decimal_places)
    return F.rint(value * scale) / scale


def mean_half_even(total: Column, count: Column, decimal_places: int) -> Column:
    """Divide a non-negative decimal ``total`` by ``count``, round half to even, and return a double.

    Dividing first would cause double rounding. Instead, rounding is based on the remainder, which measures
    how far the mean exceeds the previous even multiple of the rounding step. Returns null if ``total`` is null.
    """
    step = F.lit(Decimal(1).scaleb(-decimal_places))
    count = count.cast("decimal(14,0)")
    scaled_step = count * step
    remainder = F.try_mod(total, scaled_step * 2)
    steps_up = (
        F.when(remainder <= scaled_step * F.lit(Decimal("0.5")), 0)
        .when(remainder < scaled_step * F.lit(Decimal("1.5")), 1)
        .otherwise(2)
    )
    return (F.try_divide(total - remainder, count) + steps_up * step).cast("double")


def mean_half_up(total: Column, count: Column) -> Column:
    """Divide an integer ``total`` by ``count`` and round to the nearest integer, with ties away from zero."""
    remainder = F.try_mod(total, count)
    adjustment = F.when(
        F.abs(remainder) * 2 >= count, F.signum(remainder).cast("int")
    ).otherwise(0)
    return (F.try_divide(total - remainder, count) + adjustment).cast("bigint")


def exact_sum(int_column: Column | str) -> Column:
    """Sum an integer column as a decimal, so the result neither overflows nor depends on row order."""
    column = F.col(int_column) if isinstance(int_column, str) else int_column
    return F.sum(column.cast("decimal(22,0)"))
