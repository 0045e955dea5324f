"""Revenue, trend and fleet reports over the rentals fact and its dimensions.

Every report joins the fact to dimensions on their unique surrogate keys with inner joins,
so a fact row whose key finds no dimension row is left out. Dimensions are projected to the
columns a report needs before the join. Money is summed exactly (each amount rounded to
cents, then added as a decimal) so results do not depend on row order or partitioning.
Reports that roll up several levels aggregate the fact once at the finest level and roll the
small aggregate up, rather than expanding fact rows.

Each report has a DuckDB statement beside it that states the same result over the raw tables
(``loaded_rentals``, ``locations``, ``cars``, ``calendar``, ``customer_versions``), used by the
tests as an independent oracle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions import cents, month_start

# DuckDB expression: total_rental_amount rounded half-up to cents on its shortest decimal form.
_CENTS_SQL = "CAST(ROUND(CAST(CAST(f.total_rental_amount AS VARCHAR) AS DECIMAL(38,20)), 2) AS DECIMAL(38,2))"


def _money(col: str = "total_rental_amount"):
    return F.sum(cents(F.col(col)))


def _with_pickup_name(fact: DataFrame, locations: DataFrame) -> DataFrame:
    loc = locations.select(F.col("location_key").alias("pickup_location_key"), "location_name")
    return fact.join(loc, "pickup_location_key")


def _with_start(fact: DataFrame, calendar: DataFrame, *cols: str) -> DataFrame:
    cal = calendar.select(F.col("date_key").alias("start_date_key"), *cols)
    return fact.join(cal, "start_date_key")


def revenue_by_pickup_location(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Total revenue per pickup location name, highest first; locations sharing a name merge."""
    return (_with_pickup_name(fact, locations)
            .groupBy("location_name").agg(_money().cast("double").alias("total_revenue"))
            .orderBy(F.col("total_revenue").desc(), F.col("location_name").asc()))


REVENUE_BY_PICKUP_LOCATION_SQL = f"""
SELECT l.location_name, CAST(SUM({_CENTS_SQL}) AS DOUBLE) AS total_revenue
FROM loaded_rentals f JOIN locations l ON f.pickup_location_key = l.location_key
GROUP BY l.location_name
ORDER BY total_revenue DESC, l.location_name
"""


def customer_rental_patterns(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Rentals and mean duration per customer name, counting rentals keyed to current versions only."""
    cur = customers.filter(F.col("is_current")).select("customer_key", "name")
    return (fact.join(cur, "customer_key")
            .groupBy("name").agg(F.count(F.lit(1)).alias("rental_count"),
                                 F.avg(F.col("rental_duration_days").cast("double")).alias("avg_duration"))
            .orderBy(F.col("rental_count").desc(), F.col("name").asc_nulls_first()))


CUSTOMER_RENTAL_PATTERNS_SQL = """
SELECT c.name, COUNT(*) AS rental_count, AVG(CAST(f.rental_duration_days AS DOUBLE)) AS avg_duration
FROM loaded_rentals f JOIN customer_versions c ON f.customer_key = c.customer_key
WHERE c.is_current
GROUP BY c.name
ORDER BY rental_count DESC, c.name NULLS FIRST
"""


def latest_current_name(customers: DataFrame) -> DataFrame:
    """Per customer id, the name on its current row with the latest effective date (ties: largest key)."""
    return (customers.filter(F.col("is_current"))
            .groupBy("customer_id")
            .agg(F.max_by("name", F.struct("effective_date", "customer_key")).alias("name")))


def customer_rental_patterns_all_versions(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Rentals and mean duration per customer id across all of its versions."""
    ids = customers.select("customer_key", "customer_id")
    per = (fact.join(ids, "customer_key")
           .groupBy("customer_id").agg(F.count(F.lit(1)).alias("rental_count"),
                                       F.avg(F.col("rental_duration_days").cast("double")).alias("avg_duration")))
    return per.join(latest_current_name(customers), "customer_id", "left").select(
        "customer_id", "name", "rental_count", "avg_duration")


CUSTOMER_RENTAL_PATTERNS_ALL_VERSIONS_SQL = """
WITH per AS (
  SELECT c.customer_id, COUNT(*) AS rental_count, AVG(CAST(f.rental_duration_days AS DOUBLE)) AS avg_duration
  FROM loaded_rentals f JOIN customer_versions c ON f.customer_key = c.customer_key
  GROUP BY c.customer_id),
nm AS (
  SELECT customer_id, name FROM (
    SELECT customer_id, name, ROW_NUMBER() OVER (PARTITION BY customer_id
           ORDER BY effective_date DESC, customer_key DESC) AS rn
    FROM customer_versions WHERE is_current) WHERE rn = 1)
SELECT per.customer_id, nm.name, per.rental_count, per.avg_duration
FROM per LEFT JOIN nm ON per.customer_id = nm.customer_id
"""


def revenue_by_car(fact: DataFrame, cars: DataFrame) -> DataFrame:
    """Revenue and rentals per car make and model, all years together."""
    return (fact.join(cars.select("car_key", "make", "model"), "car_key")
            .groupBy("make", "model").agg(F.count(F.lit(1)).alias("rentals"),
                                          _money().cast("double").alias("total_revenue")))


REVENUE_BY_CAR_SQL = f"""
SELECT c.make, c.model, COUNT(*) AS rentals, CAST(SUM({_CENTS_SQL}) AS DOUBLE) AS total_revenue
FROM loaded_rentals f JOIN cars c ON f.car_key = c.car_key
GROUP BY c.make, c.model
"""


def revenue_by_period(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Revenue and rentals by day, month, quarter and year of the start date.

    The fact is aggregated once per start day; months, quarters and years are rolled up
    from those daily sums, which are exact decimals.
    """
    daily = (_with_start(fact, calendar, "date")
             .groupBy("date").agg(F.count(F.lit(1)).alias("rentals"), _money().alias("rev")))
    grains = {
        "day": F.col("date"),
        "month": F.trunc("date", "month"),
        "quarter": F.trunc("date", "quarter"),
        "year": F.trunc("date", "year"),
    }
    parts = [daily.groupBy(expr.alias("period_start")).agg(F.sum("rentals").alias("rentals"),
                                                           F.sum("rev").alias("rev"))
             .select(F.lit(g).alias("grain"), "period_start", "rentals", "rev")
             for g, expr in grains.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("grain", "period_start", F.col("rentals").cast("long").alias("rentals"),
                      F.col("rev").cast("double").alias("total_revenue"))


REVENUE_BY_PERIOD_SQL = f"""
WITH r AS (
  SELECT d.date AS d, {_CENTS_SQL} AS m
  FROM loaded_rentals f JOIN calendar d ON f.start_date_key = d.date_key)
SELECT 'day' AS grain, d AS period_start, COUNT(*) AS rentals, CAST(SUM(m) AS DOUBLE) AS total_revenue FROM r GROUP BY d
UNION ALL
SELECT 'month', CAST(date_trunc('month', d) AS DATE), COUNT(*), CAST(SUM(m) AS DOUBLE) FROM r GROUP BY 2
UNION ALL
SELECT 'quarter', CAST(date_trunc('quarter', d) AS DATE), COUNT(*), CAST(SUM(m) AS DOUBLE) FROM r GROUP BY 2
UNION ALL
SELECT 'year', CAST(date_trunc('year', d) AS DATE), COUNT(*), CAST(SUM(m) AS DOUBLE) FROM r GROUP BY 2
"""


def duration_distribution(fact: DataFrame) -> DataFrame:
    """Rentals and revenue per rental duration in days, negative and zero included."""
    return fact.groupBy("rental_duration_days").agg(F.count(F.lit(1)).alias("rentals"),
                                                    _money().cast("double").alias("total_revenue"))


DURATION_DISTRIBUTION_SQL = f"""
SELECT f.rental_duration_days, COUNT(*) AS rentals, CAST(SUM({_CENTS_SQL}) AS DOUBLE) AS total_revenue
FROM loaded_rentals f GROUP BY f.rental_duration_days
"""


def pickup_dropoff_flows(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Rentals and revenue per (pickup name, drop-off name) pair."""
    pick = locations.select(F.col("location_key").alias("pickup_location_key"),
                            F.col("location_name").alias("pickup_name"))
    drop = locations.select(F.col("location_key").alias("dropoff_location_key"),
                            F.col("location_name").alias("dropoff_name"))
    return (fact.join(pick, "pickup_location_key").join(drop, "dropoff_location_key")
            .groupBy("pickup_name", "dropoff_name")
            .agg(F.count(F.lit(1)).alias("rentals"), _money().cast("double").alias("total_revenue")))


PICKUP_DROPOFF_FLOWS_SQL = f"""
SELECT p.location_name AS pickup_name, d.location_name AS dropoff_name, COUNT(*) AS rentals,
       CAST(SUM({_CENTS_SQL}) AS DOUBLE) AS total_revenue
FROM loaded_rentals f JOIN locations p ON f.pickup_location_key = p.location_key
JOIN locations d ON f.dropoff_location_key = d.location_key
GROUP BY 1, 2
"""


def average_daily_amount_by_month(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly mean of the average daily amount over rentals with a positive duration, by start month."""
    return (_with_start(fact.filter(F.col("rental_duration_days") > 0), calendar, "year", "month")
            .groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("rentals"),
                 (F.sum("average_daily_rental_amount") / F.count(F.lit(1))).alias("avg_daily_amount")))


AVERAGE_DAILY_AMOUNT_BY_MONTH_SQL = """
SELECT d.year, d.month, COUNT(*) AS rentals,
       SUM(f.average_daily_rental_amount) / COUNT(*) AS avg_daily_amount
FROM loaded_rentals f JOIN calendar d ON f.start_date_key = d.date_key
WHERE f.rental_duration_days > 0
GROUP BY d.year, d.month
"""


def long_rental_trend(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly count and share of long rentals (over seven days), by start month."""
    return (_with_start(fact, calendar, "year", "month")
            .groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("rentals"), F.count_if(F.col("is_long_rental")).alias("long_rentals"))
            .withColumn("long_share", F.col("long_rentals") / F.col("rentals")))


LONG_RENTAL_TREND_SQL = """
SELECT d.year, d.month, COUNT(*) AS rentals, COUNT(*) FILTER (WHERE f.is_long_rental) AS long_rentals,
       (COUNT(*) FILTER (WHERE f.is_long_rental)) / COUNT(*) AS long_share
FROM loaded_rentals f JOIN calendar d ON f.start_date_key = d.date_key
GROUP BY d.year, d.month
"""


def revenue_rollup_location_month(fact: DataFrame, locations: DataFrame, calendar: DataFrame) -> DataFrame:
    """Revenue by pickup location and start month with per-location subtotals and a grand total.

    ``level`` is 2 for (location, month), 1 for a location's total, 0 for the grand total.
    """
    detail = (_with_start(_with_pickup_name(fact, locations), calendar, "date")
              .groupBy("location_name", F.trunc("date", "month").alias("month_start"))
              .agg(F.count(F.lit(1)).alias("rentals"), _money().alias("rev")))
    rolled = detail.rollup("location_name", "month_start").agg(
        F.sum("rentals").alias("rentals"), F.sum("rev").alias("rev"), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), "location_name", "month_start",
                         F.col("rentals").cast("long").alias("rentals"),
                         F.col("rev").cast("double").alias("total_revenue"))


REVENUE_ROLLUP_LOCATION_MONTH_SQL = f"""
SELECT CAST(2 - GROUPING(l.location_name) - GROUPING(CAST(date_trunc('month', d.date) AS DATE)) AS INTEGER) AS level,
       l.location_name, CAST(date_trunc('month', d.date) AS DATE) AS month_start,
       COUNT(*) AS rentals, CAST(SUM({_CENTS_SQL}) AS DOUBLE) AS total_revenue
FROM loaded_rentals f JOIN locations l ON f.pickup_location_key = l.location_key
JOIN calendar d ON f.start_date_key = d.date_key
GROUP BY ROLLUP (l.location_name, CAST(date_trunc('month', d.date) AS DATE))
"""


def running_daily_revenue(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Daily revenue by start date, a running total and a trailing seven-calendar-day sum.

    The windows run over one row per date (the daily aggregate), not over rentals.
    """
    daily = (_with_start(fact, calendar, "date").groupBy("date").agg(_money().alias("rev"))
             .withColumn("_d", F.unix_date("date")))
    running = Window.orderBy("_d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    trailing = Window.orderBy("_d").rangeBetween(-6, 0)
    return daily.select("date", F.col("rev").cast("double").alias("revenue"),
                        F.sum("rev").over(running).cast("double").alias("running_revenue"),
                        F.sum("rev").over(trailing).cast("double").alias("trailing_7d"))


RUNNING_DAILY_REVENUE_SQL = f"""
WITH daily AS (
  SELECT d.date, SUM({_CENTS_SQL}) AS rev
  FROM loaded_rentals f JOIN calendar d ON f.start_date_key = d.date_key GROUP BY d.date)
SELECT a.date, CAST(a.rev AS DOUBLE) AS revenue,
       CAST((SELECT SUM(b.rev) FROM daily b WHERE b.date <= a.date) AS DOUBLE) AS running_revenue,
       CAST((SELECT SUM(b.rev) FROM daily b WHERE b.date BETWEEN a.date - 6 AND a.date) AS DOUBLE) AS trailing_7d
FROM daily a
"""


def location_net_flow(fact: DataFrame, locations: DataFrame, calendar: DataFrame) -> DataFrame:
    """Departures, arrivals, net change and cumulative net per location and day.

    A rental leaves its pickup location on its start date and arrives at its drop-off
    location on its end date. Rentals with any of those four keys unresolved count nowhere.
    """
    keys = locations.select("location_key")
    days = calendar.select("date_key", "date")
    ok = (fact.join(keys.withColumnRenamed("location_key", "pickup_location_key"), "pickup_location_key", "left_semi")
          .join(keys.withColumnRenamed("location_key", "dropoff_location_key"), "dropoff_location_key", "left_semi")
          .join(days.select(F.col("date_key").alias("start_date_key"), F.col("date").alias("start")), "start_date_key")
          .join(days.select(F.col("date_key").alias("end_date_key"), F.col("date").alias("end")), "end_date_key"))
    moves = ok.select(
        F.explode(F.array(
            F.struct(F.col("pickup_location_key").alias("location_key"), F.col("start").alias("date"),
                     F.lit(1).alias("dep"), F.lit(0).alias("arr")),
            F.struct(F.col("dropoff_location_key").alias("location_key"), F.col("end").alias("date"),
                     F.lit(0).alias("dep"), F.lit(1).alias("arr")))).alias("m")).select("m.*")
    per = moves.groupBy("location_key", "date").agg(F.sum("dep").cast("long").alias("departures"),
                                                    F.sum("arr").cast("long").alias("arrivals"))
    w = Window.partitionBy("location_key").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    net = F.col("arrivals") - F.col("departures")
    return per.select("location_key", "date", "departures", "arrivals", net.alias("net"),
                      F.sum(net).over(w).alias("cumulative_net"))


LOCATION_NET_FLOW_SQL = """
WITH ok AS (
  SELECT f.pickup_location_key, f.dropoff_location_key, s.date AS s, e.date AS e
  FROM loaded_rentals f
  JOIN calendar s ON f.start_date_key = s.date_key
  JOIN calendar e ON f.end_date_key = e.date_key
  WHERE f.pickup_location_key IN (SELECT location_key FROM locations)
    AND f.dropoff_location_key IN (SELECT location_key FROM locations)),
moves AS (
  SELECT pickup_location_key AS location_key, s AS date, 1 AS dep, 0 AS arr FROM ok
  UNION ALL
  SELECT dropoff_location_key, e, 0, 1 FROM ok),
per AS (
  SELECT location_key, date, CAST(SUM(dep) AS BIGINT) AS departures, CAST(SUM(arr) AS BIGINT) AS arrivals
  FROM moves GROUP BY 1, 2)
SELECT location_key, date, departures, arrivals, arrivals - departures AS net,
       CAST(SUM(arrivals - departures) OVER (PARTITION BY location_key ORDER BY date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_net
FROM per
"""


def fleet_utilization(fact: DataFrame, cars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rented car-days per car and month, counting each day a rental covers in that month.

    A rental of d > 0 days covers its start date and the next d - 1 days. Each rental is
    expanded into the months it touches (not into days), and the covered days of a month
    are the overlap of the rental's span with that month.
    """
    base = (fact.filter(F.col("rental_duration_days") > 0)
            .join(cars.select("car_key"), "car_key", "left_semi")
            .join(calendar.select(F.col("date_key").alias("start_date_key"), F.col("date").alias("start")),
                  "start_date_key")
            .withColumn("_end", F.date_add("start", F.col("rental_duration_days"))))  # exclusive end
    months = base.withColumn(
        "month_start",
        F.explode(F.sequence(F.trunc("start", "month"), F.trunc(F.date_sub("_end", 1), "month"),
                             F.expr("INTERVAL 1 MONTH"))))
    next_month = F.add_months("month_start", 1)
    lo = F.greatest(F.col("start"), F.col("month_start"))
    hi = F.least(F.col("_end"), next_month)
    covered = F.datediff(hi, lo)
    return (months.withColumn("_days", covered)
            .groupBy("car_key", "month_start")
            .agg(F.sum(F.col("_days") * F.col("quantity")).cast("long").alias("car_days"),
                 F.count(F.lit(1)).alias("rentals")))


FLEET_UTILIZATION_SQL = """
WITH base AS (
  SELECT f.car_key, f.quantity, s.date AS start, s.date + f.rental_duration_days AS e
  FROM loaded_rentals f JOIN calendar s ON f.start_date_key = s.date_key
  WHERE f.rental_duration_days > 0 AND f.car_key IN (SELECT car_key FROM cars)),
months AS (
  SELECT base.*, CAST(m AS DATE) AS month_start
  FROM base, LATERAL (SELECT UNNEST(generate_series(CAST(date_trunc('month', start) AS TIMESTAMP),
                                                    CAST(date_trunc('month', e - 1) AS TIMESTAMP),
                                                    INTERVAL 1 MONTH)) AS m))
SELECT car_key, month_start,
       CAST(SUM(quantity * (least(e, CAST(month_start + INTERVAL 1 MONTH AS DATE)) - greatest(start, month_start))) AS BIGINT) AS car_days,
       COUNT(*) AS rentals
FROM months GROUP BY car_key, month_start
"""


def revenue_by_car_age(fact: DataFrame, cars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Revenue, rentals and mean duration by car age (start year minus model year)."""
    joined = (fact.join(cars.select("car_key", F.col("year").alias("car_year")), "car_key")
              .join(calendar.select(F.col("date_key").alias("start_date_key"), F.col("year").alias("start_year")),
                    "start_date_key"))
    return (joined.groupBy((F.col("start_year").cast("long") - F.col("car_year")).alias("car_age"))
            .agg(F.count(F.lit(1)).alias("rentals"), _money().cast("double").alias("total_revenue"),
                 F.avg(F.col("rental_duration_days").cast("double")).alias("avg_duration")))


REVENUE_BY_CAR_AGE_SQL = f"""
SELECT CAST(d.year AS BIGINT) - c.year AS car_age, COUNT(*) AS rentals,
       CAST(SUM({_CENTS_SQL}) AS DOUBLE) AS total_revenue, AVG(CAST(f.rental_duration_days AS DOUBLE)) AS avg_duration
FROM loaded_rentals f JOIN cars c ON f.car_key = c.car_key JOIN calendar d ON f.start_date_key = d.date_key
GROUP BY 1
"""


def top_cars_per_location(fact: DataFrame, cars: DataFrame, locations: DataFrame, k: int = 3) -> DataFrame:
    """For each pickup location name, the k most rented (make, model) pairs, ties by make then model."""
    counts = (_with_pickup_name(fact, locations).join(cars.select("car_key", "make", "model"), "car_key")
              .groupBy("location_name", "make", "model").agg(F.count(F.lit(1)).alias("rentals")))
    w = Window.partitionBy("location_name").orderBy(F.col("rentals").desc(), "make", "model")
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("location_name", F.col("rank").cast("int"), "make", "model", "rentals"))


TOP_CARS_PER_LOCATION_SQL = """
SELECT location_name, CAST(rank AS INTEGER) AS rank, make, model, rentals FROM (
  SELECT location_name, make, model, rentals,
         ROW_NUMBER() OVER (PARTITION BY location_name ORDER BY rentals DESC, make, model) AS rank
  FROM (SELECT l.location_name, c.make, c.model, COUNT(*) AS rentals
        FROM loaded_rentals f JOIN locations l ON f.pickup_location_key = l.location_key
        JOIN cars c ON f.car_key = c.car_key GROUP BY 1, 2, 3))
WHERE rank <= 3
"""


def top_customers_by_revenue(fact: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The k customer ids with the highest revenue over all their versions, ties by id."""
    per = (fact.join(customers.select("customer_key", "customer_id"), "customer_key")
           .groupBy("customer_id").agg(F.count(F.lit(1)).alias("rentals"), _money().alias("rev")))
    top = per.orderBy(F.col("rev").desc(), F.col("customer_id").asc()).limit(k)
    w = Window.orderBy(F.col("rev").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "rentals",
                      F.col("rev").cast("double").alias("total_revenue"))


TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY rev DESC, customer_id) AS INTEGER) AS rank, customer_id, rentals,
       CAST(rev AS DOUBLE) AS total_revenue
FROM (SELECT c.customer_id, COUNT(*) AS rentals, SUM({_CENTS_SQL}) AS rev
      FROM loaded_rentals f JOIN customer_versions c ON f.customer_key = c.customer_key GROUP BY 1)
ORDER BY rev DESC, customer_id LIMIT 10
"""


def one_way_share(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Per pickup location key: rentals, one-way rentals and their share, and the top other drop-off."""
    keys = locations.select("location_key")
    ok = (fact.join(keys.withColumnRenamed("location_key", "pickup_location_key"), "pickup_location_key", "left_semi")
          .join(keys.withColumnRenamed("location_key", "dropoff_location_key"), "dropoff_location_key", "left_semi"))
    pairs = ok.groupBy("pickup_location_key", "dropoff_location_key").agg(F.count(F.lit(1)).alias("n"))
    one_way = F.col("dropoff_location_key") != F.col("pickup_location_key")
    per = pairs.groupBy("pickup_location_key").agg(
        F.sum("n").alias("rentals"),
        F.sum(F.when(one_way, F.col("n")).otherwise(0)).alias("one_way"),
        F.min_by(F.when(one_way, F.col("dropoff_location_key")),
                 F.when(one_way, F.struct((-F.col("n")).alias("n"), F.col("dropoff_location_key")))).alias("top"))
    return per.select("pickup_location_key", F.col("rentals").cast("long"), F.col("one_way").cast("long"),
                      (F.col("one_way") / F.col("rentals")).alias("one_way_share"),
                      F.col("top").alias("top_dropoff_key"))


ONE_WAY_SHARE_SQL = """
WITH ok AS (
  SELECT * FROM loaded_rentals
  WHERE pickup_location_key IN (SELECT location_key FROM locations)
    AND dropoff_location_key IN (SELECT location_key FROM locations)),
pairs AS (SELECT pickup_location_key, dropoff_location_key, COUNT(*) AS n FROM ok GROUP BY 1, 2),
top AS (
  SELECT pickup_location_key, dropoff_location_key AS top_dropoff_key FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY pickup_location_key ORDER BY n DESC, dropoff_location_key) AS rn
    FROM pairs WHERE dropoff_location_key <> pickup_location_key) WHERE rn = 1)
SELECT p.pickup_location_key, CAST(SUM(n) AS BIGINT) AS rentals,
       CAST(SUM(CASE WHEN dropoff_location_key <> p.pickup_location_key THEN n ELSE 0 END) AS BIGINT) AS one_way,
       SUM(CASE WHEN dropoff_location_key <> p.pickup_location_key THEN n ELSE 0 END) / SUM(n) AS one_way_share,
       ANY_VALUE(t.top_dropoff_key) AS top_dropoff_key
FROM pairs p LEFT JOIN top t ON p.pickup_location_key = t.pickup_location_key
GROUP BY p.pickup_location_key
"""
