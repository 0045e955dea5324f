"""Date expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four digits, dash, two digits, dash, two digits: no spaces, times or one-digit parts.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def exact_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` text naming a real day; anything else (junk, 2025-02-30) is NULL."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def date_key(day: Column) -> Column:
    """The integer ``yyyymmdd`` key of a date."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def month_start(day: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(day, "month")
