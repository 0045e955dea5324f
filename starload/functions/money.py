"""Exact money sums: each amount is rounded half-up to cents, then summed as a decimal."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def cents(amount: Column) -> Column:
    """The amount rounded half-up to cents on its shortest decimal form, as an exact decimal."""
    return F.round(amount, 2).cast(MONEY)


def money_sum(amount: Column) -> Column:
    """Sum of amounts rounded to cents, exact and independent of row order, returned as double."""
    return F.sum(cents(amount)).cast("double")
