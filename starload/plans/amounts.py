"""Amounts over time and against their peers: revenue as restated after each batch, and implausible amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions import exact_date, total_rental_amount
from starload.functions.money import MONEY, cents
from starload.session import filed


def revenue_restatements(rentals: DataFrame) -> DataFrame:
    """Each start month's rentals and revenue as they stood after every batch, and the change by that batch.

    A rental counts with the row that arrived last so far. When a later batch replaces that row, the old one is taken out
    and the new one added at that batch; running sums of these corrections give every state, so a
    rental is never repeated for the batches in which nothing happened to it. Rows without id, amount, quantity or a real
    start date don't count.
    """
    total = total_rental_amount(F.col("amount"), F.col("quantity"))
    start = exact_date(F.col("rental_period.start_date"))
    usable = (rentals.filter("rental_id <> '' and batch_date is not null").select("rental_id", "batch_date", "received_at", total.alias("total"), start.alias("start"))
              .dropna(subset=["total", "start"]))
    # Pre-aggregated, a rental has one row per batch at most.
    latest = usable.groupBy("rental_id", "batch_date").agg(F.max(F.struct("received_at", "total", "start")).alias("row"))
    batches = Window.partitionBy("rental_id").orderBy("batch_date")
    states = latest.select("batch_date", F.max("row").over(batches).alias("now"),
                           F.max("row").over(batches.rowsBetween(Window.unboundedPreceding, -1)).alias("before"))

    def entry(row: str, sign: int) -> Column:
        return F.struct(F.trunc(f"{row}.start", "month").alias("month_start"), F.lit(sign).alias("rentals"),
                        (cents(F.col(f"{row}.total")) * sign).cast(MONEY).alias("revenue"))

    corrections = (states.filter("before is null or before <> now")
                   .select("batch_date", F.explode(F.when(F.col("before").isNull(), F.array(entry("now", 1)))
                                                   .otherwise(F.array(entry("now", 1), entry("before", -1)))).alias("entry"))
                   .groupBy("entry.month_start", "batch_date")
                   .agg(F.sum("entry.rentals").alias("rentals"), F.sum("entry.revenue").alias("change")))
    # From here on there is one row per month and batch.
    days = rentals.select("batch_date").distinct()
    last = days.agg(F.max("batch_date")).first()[0]
    months = (corrections.groupBy("month_start").agg(F.min("batch_date").alias("first"))
              .select("month_start", F.explode(F.sequence("first", F.lit(last).cast("date"))).alias("batch_date")).join(days, "batch_date"))
    so_far = Window.partitionBy("month_start").orderBy("batch_date")
    return months.join(corrections, ["month_start", "batch_date"], "left").select(
        "batch_date", "month_start", F.coalesce(F.sum("rentals").over(so_far), F.lit(0)).cast("long").alias("rentals"),
        F.coalesce(F.sum("change").over(so_far), F.lit(0)).cast("double").alias("revenue"),
        F.coalesce("change", F.lit(0)).cast("double").alias("change"))


def group_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact median of the positive values of each group; of two middle values, the lower one.

    Values are first counted in ranges a thousandth wide, which tells the range that holds the median and its place
    there; then the distinct values of that range are counted. No task holds a group's rows. Both small results are
    kept as files, whose size Spark knows: it then sends them to the rows rather than gathering each group's rows for them.
    """
    positive = rows.filter((F.col(value) > 0) & (F.col(value) < float("inf"))).select(
        *keys, value, F.floor(F.log(value) * 1000).alias("_range"))

    def holding(counts: DataFrame, order: str, place: Column) -> DataFrame:
        """The row of each group in which the running count reaches ``place``, with the place inside it."""
        before = F.sum("_n").over(Window.partitionBy(*keys).orderBy(order)) - F.col("_n")
        return (counts.withColumn("_before", before).withColumn("_place", place - F.col("_before"))
                .filter("_place between 1 and _n").select(*keys, order, "_place"))

    everything = F.sum("_n").over(Window.partitionBy(*keys))
    ranges = positive.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_n"))
    middle = filed(holding(ranges.withColumn("_all", everything), "_range", F.expr("(_all + 1) div 2")), "median_ranges")
    values = positive.join(middle, [*keys, "_range"]).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"), F.first("_place").alias("_wanted"))
    return filed(holding(values, value, F.col("_wanted")).select(*keys, F.col(value).alias("median")), "medians")


def implausible_amounts(rentals: DataFrame, times: float = 10) -> DataFrame:
    """Raw rentals whose amount is more than ``times`` the median amount of their make and model.

    Case and outer spaces of make and model don't matter. Repeated rows stay repeated.
    """
    cars = rentals.select("rental_id", "batch_date", "received_at", F.col("car.make").alias("make"), F.col("car.model").alias("model"), "amount",
                          F.lower(F.trim("car.make")).alias("_make"), F.lower(F.trim("car.model")).alias("_model"))
    cars = cars.dropna(subset=["make", "model", "amount"])
    medians = group_medians(cars, ["_make", "_model"], "amount")
    return (cars.join(medians, ["_make", "_model"]).filter(F.col("amount") > times * F.col("median"))
            .select("rental_id", "batch_date", "received_at", "make", "model", "amount", F.col("median").alias("median_amount")))


REVENUE_RESTATEMENTS_SQL = """
WITH usable AS (
  SELECT rental_id, batch_date, received_at, amount * quantity AS total,
         CASE WHEN regexp_full_match(rental_period.start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(try_strptime(rental_period.start_date, '%Y-%m-%d') AS DATE) END AS start
  FROM rental_records WHERE rental_id <> '' AND amount * quantity IS NOT NULL
), days AS (SELECT DISTINCT batch_date FROM rental_records),
standing AS (
  SELECT d.batch_date, date_trunc('month', u.start)::DATE AS month_start,
         round(CAST(u.total AS DECIMAL(38, 6)), 2)::DECIMAL(38, 2) AS revenue
  FROM days d JOIN usable u ON u.batch_date <= d.batch_date AND u.start IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY d.batch_date, u.rental_id ORDER BY u.received_at DESC, u.total DESC, u.start DESC) = 1
), seen AS (
  SELECT month_start, min(batch_date) AS first FROM standing GROUP BY month_start
), stated AS (
  SELECT d.batch_date, s.month_start, count(t.revenue) AS rentals, coalesce(sum(t.revenue), 0) AS revenue
  FROM days d JOIN seen s ON s.first <= d.batch_date
  LEFT JOIN standing t ON t.batch_date = d.batch_date AND t.month_start = s.month_start GROUP BY ALL
)
SELECT batch_date, month_start, rentals, revenue::DOUBLE AS revenue,
       (revenue - lag(revenue, 1, 0) OVER (PARTITION BY month_start ORDER BY batch_date))::DOUBLE AS change
FROM stated
"""

IMPLAUSIBLE_AMOUNTS_SQL = """
WITH cars AS (
  SELECT rental_id, batch_date, received_at, car.make AS make, car.model AS model, amount,
         lower(trim(car.make, ' ')) AS folded_make, lower(trim(car.model, ' ')) AS folded_model
  FROM rental_records WHERE car.make IS NOT NULL AND car.model IS NOT NULL AND amount IS NOT NULL
), ordered AS (
  SELECT folded_make, folded_model, amount, count(*) OVER (PARTITION BY folded_make, folded_model) AS n,
         row_number() OVER (PARTITION BY folded_make, folded_model ORDER BY amount) AS place
  FROM cars WHERE amount > 0
)
SELECT rental_id, batch_date, received_at, make, model, c.amount, o.amount AS median_amount
FROM cars c JOIN ordered o USING (folded_make, folded_model)
WHERE o.place = (o.n + 1) // 2 AND c.amount > 10 * o.amount
"""
