"""Revenue by the days it is earned on, and the part that is billed but not yet earned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.money import MONEY, cents


def earned_revenue_by_month(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per month: revenue billed for rentals that start in it, revenue earned by its days, and what is still deferred.

    A rental covers as many days as it lasts, from its start date on, and at least that date. Its amount is split over them in
    whole cents, with those left over on the first days. The share of any run of days follows from its ends, so a
    rental takes one row per month it touches, however long it lasts. Rentals that start outside the calendar don't count;
    a missing amount counts as zero.
    """
    starts = calendar.select(F.col("date_key").alias("start_date_key"), F.col("date").alias("start"))
    # Equal rentals are counted first, so that fewer rows are split.
    rentals = (fact.join(starts, "start_date_key")
               .select("start", F.greatest(F.coalesce("rental_duration_days", F.lit(1)), F.lit(1)).alias("days"),
                       (F.coalesce(cents(F.col("total_rental_amount")), F.lit(0)) * 100).cast("long").alias("amount"))
               .groupBy("start", "days", "amount").agg(F.count(F.lit(1)).alias("n")))
    month = F.explode(F.sequence(F.trunc("start", "month"), F.trunc(F.date_add("start", F.col("days") - 1), "month"), F.expr("interval 1 month")))
    shares = rentals.select("*", month.alias("month_start"))

    def earned_before(day: Column) -> Column:
        """Cents earned on the covered days before ``day``."""
        passed = F.greatest(F.lit(0), F.least("days", F.datediff(day, "start"))).cast("long")
        rest = F.col("amount") % F.col("days")
        return F.expr("amount div days") * passed + F.signum(rest).cast("long") * F.least(passed, F.abs(rest))

    earned = earned_before(F.add_months("month_start", 1)) - earned_before(F.col("month_start"))
    billed = F.when(F.trunc("start", "month") == F.col("month_start"), F.col("amount")).otherwise(0)
    months = shares.groupBy("month_start").agg(*[F.sum(c.cast(MONEY) * F.col("n")).cast(MONEY).alias(name) for name, c in (("billed", billed), ("earned", earned))])
    # One row per month from here on.
    so_far = Window.orderBy("month_start")
    deferred = F.sum(F.col("billed") - F.col("earned")).over(so_far)
    return months.select("month_start", *[(c / 100).cast("double").alias(name)
                                          for name, c in (("billed", F.col("billed")), ("earned", F.col("earned")), ("deferred", deferred))])


EARNED_REVENUE_BY_MONTH_SQL = """
WITH rentals AS (
  SELECT row_number() OVER () AS id, c.date AS start, CASE WHEN rental_duration_days > 0 THEN rental_duration_days ELSE 1 END AS days,
         (coalesce(round(CAST(total_rental_amount AS DECIMAL(38, 6)), 2), 0) * 100)::BIGINT AS amount
  FROM loaded_rentals JOIN calendar c ON c.date_key = start_date_key
), parts AS (
  SELECT date_trunc('month', start + day::INT)::DATE AS month_start, CASE WHEN day = 0 THEN amount ELSE 0 END AS billed,
         sign(amount) * (abs(amount) // days + CASE WHEN day < abs(amount) % days THEN 1 ELSE 0 END) AS earned
  FROM (SELECT *, unnest(range(days)) AS day FROM rentals)
), months AS (SELECT month_start, sum(billed) AS billed, sum(earned) AS earned FROM parts GROUP BY month_start)
SELECT month_start, billed / 100 AS billed, earned / 100 AS earned, sum(billed - earned) OVER (ORDER BY month_start) / 100 AS deferred
FROM months
"""
