"""Customer dimension views and customer behaviour analytics.

Dimension views (current rows, point-in-time, history summary, integrity audit, repair)
work per ``customer_id``; any per-customer ordering is a window partitioned by customer, and
a customer's versions are few. Behaviour analytics map each fact row's ``customer_key`` to
its ``customer_id`` (any version) and aggregate in two steps — first per customer and
period or location, then per customer or period — so a customer holding a large share of
rentals is combined map-side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions import cents
from starload.operators.scd2 import scd2_current, versions_valid_at
from starload.schemas import CUSTOMER_COLUMNS

_CENTS_SQL = "CAST(ROUND(CAST(CAST(f.total_rental_amount AS VARCHAR) AS DECIMAL(38,20)), 2) AS DECIMAL(38,2))"


def current_customers(customers: DataFrame) -> DataFrame:
    """Every current version, unchanged; a customer with two current rows yields both."""
    return scd2_current(customers).select(*CUSTOMER_COLUMNS)


CURRENT_CUSTOMERS_SQL = "SELECT * FROM customer_versions WHERE is_current"


def customer_dim_as_of(customers: DataFrame, moment: Column) -> DataFrame:
    """Versions valid at ``moment``; overlapping versions can both appear."""
    return versions_valid_at(customers, moment).select(*CUSTOMER_COLUMNS)


CUSTOMER_DIM_AS_OF_SQL = """
SELECT * FROM customer_versions
WHERE effective_date <= TIMESTAMP '2025-03-01 00:00:00'
  AND (end_date IS NULL OR TIMESTAMP '2025-03-01 00:00:00' < end_date)
"""


def customer_current_dedup(customers: DataFrame) -> DataFrame:
    """Repair customers with several current rows, keeping the latest one current.

    Each earlier current row (by effective_date, then key) is closed at the effective date
    of the next current row. Only current rows are windowed; history passes through.
    """
    cur = scd2_current(customers)
    w = Window.partitionBy("customer_id").orderBy("effective_date", "customer_key")
    nxt = F.lead("effective_date").over(w)
    has_next = F.lead("customer_key").over(w).isNotNull()
    fixed = cur.select(
        "customer_key", "customer_id", "name", "email", "phone", "effective_date",
        F.when(has_next, nxt).otherwise(F.col("end_date")).alias("end_date"),
        F.when(has_next, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"))
    rest = customers.filter(~F.col("is_current") | F.col("is_current").isNull())
    return rest.select(*CUSTOMER_COLUMNS).unionByName(fixed.select(*CUSTOMER_COLUMNS))


CUSTOMER_CURRENT_DEDUP_SQL = """
WITH cur AS (
  SELECT *, LEAD(effective_date) OVER w AS nxt, LEAD(customer_key) OVER w AS nxt_key
  FROM customer_versions WHERE is_current
  WINDOW w AS (PARTITION BY customer_id ORDER BY effective_date, customer_key))
SELECT customer_key, customer_id, name, email, phone, effective_date,
       CASE WHEN nxt_key IS NOT NULL THEN nxt ELSE end_date END AS end_date,
       CASE WHEN nxt_key IS NOT NULL THEN FALSE ELSE is_current END AS is_current
FROM cur
UNION ALL
SELECT * FROM customer_versions WHERE NOT is_current OR is_current IS NULL
"""


def customer_version_counts(customers: DataFrame) -> DataFrame:
    """Per customer: versions, first and last effective dates, and attribute changes between adjacent versions."""
    w = Window.partitionBy("customer_id").orderBy("effective_date", "customer_key")
    flagged = customers.select(
        "customer_id", "effective_date",
        *[(F.lag("customer_key").over(w).isNotNull() & ~F.col(a).eqNullSafe(F.lag(a).over(w))).alias(f"_{a}")
          for a in ("name", "email", "phone")])
    return flagged.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("effective_date").alias("first_effective"),
        F.max("effective_date").alias("last_effective"),
        F.count_if("_name").alias("name_changes"),
        F.count_if("_email").alias("email_changes"),
        F.count_if("_phone").alias("phone_changes"))


CUSTOMER_VERSION_COUNTS_SQL = """
WITH f AS (
  SELECT customer_id, effective_date,
         LAG(customer_key) OVER w IS NOT NULL AND name IS DISTINCT FROM LAG(name) OVER w AS n,
         LAG(customer_key) OVER w IS NOT NULL AND email IS DISTINCT FROM LAG(email) OVER w AS e,
         LAG(customer_key) OVER w IS NOT NULL AND phone IS DISTINCT FROM LAG(phone) OVER w AS p
  FROM customer_versions
  WINDOW w AS (PARTITION BY customer_id ORDER BY effective_date, customer_key))
SELECT customer_id, COUNT(*) AS versions, MIN(effective_date) AS first_effective, MAX(effective_date) AS last_effective,
       COUNT(*) FILTER (WHERE n) AS name_changes, COUNT(*) FILTER (WHERE e) AS email_changes,
       COUNT(*) FILTER (WHERE p) AS phone_changes
FROM f GROUP BY customer_id
"""


def scd2_integrity_audit(customers: DataFrame) -> DataFrame:
    """Customers whose history breaks type 2 rules, one row per customer and problem.

    ``rows`` counts the rows involved: the current rows (many_current), all of the customer's
    rows (no_current), the inconsistent rows (open_closed), or the adjacent pairs affected
    (overlap, gap).
    """
    w = Window.partitionBy("customer_id").orderBy("effective_date", "customer_key")
    nxt = F.lead("effective_date").over(w)
    has_next = F.lead("customer_key").over(w).isNotNull()
    rows = customers.select(
        "customer_id",
        F.coalesce(F.col("is_current"), F.lit(False)).alias("_cur"),
        ((~F.col("is_current") & F.col("end_date").isNull())
         | (F.col("is_current") & F.col("end_date").isNotNull())).alias("_open_closed"),
        (has_next & F.col("end_date").isNotNull() & (F.col("end_date") > nxt)).alias("_overlap"),
        (has_next & F.col("end_date").isNotNull() & (F.col("end_date") < nxt)).alias("_gap"))
    per = rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if("_cur").alias("current"),
        F.count_if("_open_closed").alias("open_closed"),
        F.count_if("_overlap").alias("overlap"),
        F.count_if("_gap").alias("gap"))
    problems = F.array(
        F.when(F.col("current") > 1, F.struct(F.lit("many_current").alias("problem"), F.col("current").alias("rows"))),
        F.when(F.col("current") == 0, F.struct(F.lit("no_current").alias("problem"), F.col("versions").alias("rows"))),
        F.when(F.col("open_closed") > 0, F.struct(F.lit("open_closed").alias("problem"), F.col("open_closed").alias("rows"))),
        F.when(F.col("overlap") > 0, F.struct(F.lit("overlap").alias("problem"), F.col("overlap").alias("rows"))),
        F.when(F.col("gap") > 0, F.struct(F.lit("gap").alias("problem"), F.col("gap").alias("rows"))))
    return (per.select("customer_id", F.explode(problems).alias("p")).filter(F.col("p").isNotNull())
            .select("customer_id", "p.problem", F.col("p.rows").cast("long").alias("rows")))


SCD2_INTEGRITY_AUDIT_SQL = """
WITH r AS (
  SELECT customer_id, COALESCE(is_current, FALSE) AS cur,
         (NOT is_current AND end_date IS NULL) OR (is_current AND end_date IS NOT NULL) AS oc,
         LEAD(customer_key) OVER w IS NOT NULL AND end_date IS NOT NULL AND end_date > LEAD(effective_date) OVER w AS ov,
         LEAD(customer_key) OVER w IS NOT NULL AND end_date IS NOT NULL AND end_date < LEAD(effective_date) OVER w AS gp
  FROM customer_versions
  WINDOW w AS (PARTITION BY customer_id ORDER BY effective_date, customer_key)),
per AS (
  SELECT customer_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE cur) AS c, COUNT(*) FILTER (WHERE oc) AS oc,
         COUNT(*) FILTER (WHERE ov) AS ov, COUNT(*) FILTER (WHERE gp) AS gp
  FROM r GROUP BY customer_id)
SELECT customer_id, 'many_current' AS problem, c AS rows FROM per WHERE c > 1
UNION ALL SELECT customer_id, 'no_current', n FROM per WHERE c = 0
UNION ALL SELECT customer_id, 'open_closed', oc FROM per WHERE oc > 0
UNION ALL SELECT customer_id, 'overlap', ov FROM per WHERE ov > 0
UNION ALL SELECT customer_id, 'gap', gp FROM per WHERE gp > 0
"""


def _fact_with_customer_id(fact: DataFrame, customers: DataFrame) -> DataFrame:
    return fact.join(customers.select("customer_key", "customer_id"), "customer_key")


def _fact_with_start(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    return fact.join(calendar.select(F.col("date_key").alias("start_date_key"), F.col("date").alias("start")),
                     "start_date_key")


def customers_without_rentals(customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Current rows of customers with no fact row under any of their versions."""
    rented_keys = fact.select("customer_key").distinct()
    rented_ids = customers.select("customer_key", "customer_id").join(rented_keys, "customer_key", "left_semi") \
        .select("customer_id").distinct()
    return (scd2_current(customers).join(rented_ids, "customer_id", "left_anti")
            .select("customer_key", "customer_id", "name", "email", "effective_date"))


CUSTOMERS_WITHOUT_RENTALS_SQL = """
SELECT customer_key, customer_id, name, email, effective_date FROM customer_versions c
WHERE is_current AND customer_id NOT IN (
  SELECT v.customer_id FROM customer_versions v
  WHERE v.customer_key IN (SELECT customer_key FROM loaded_rentals WHERE customer_key IS NOT NULL))
"""


def rental_gap_days(fact: DataFrame, customers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per customer: rentals, distinct start days, first and last start, mean gap between distinct start days.

    The mean gap of consecutive distinct days is (last - first) / (days - 1), so plain
    aggregates suffice and no per-customer ordering is materialised.
    """
    rows = _fact_with_start(_fact_with_customer_id(fact, customers), calendar)
    per_day = rows.groupBy("customer_id", "start").agg(F.count(F.lit(1)).alias("n"))
    per = per_day.groupBy("customer_id").agg(
        F.sum("n").cast("long").alias("rentals"), F.count(F.lit(1)).alias("active_days"),
        F.min("start").alias("first_start"), F.max("start").alias("last_start"))
    gap = F.when(F.col("active_days") > 1,
                 F.datediff("last_start", "first_start") / (F.col("active_days") - 1))
    return per.withColumn("avg_gap_days", gap.cast("double"))


RENTAL_GAP_DAYS_SQL = """
SELECT c.customer_id, COUNT(*) AS rentals, COUNT(DISTINCT d.date) AS active_days,
       MIN(d.date) AS first_start, MAX(d.date) AS last_start,
       CASE WHEN COUNT(DISTINCT d.date) > 1
            THEN (MAX(d.date) - MIN(d.date)) / (COUNT(DISTINCT d.date) - 1) END AS avg_gap_days
FROM loaded_rentals f JOIN customer_versions c ON f.customer_key = c.customer_key
JOIN calendar d ON f.start_date_key = d.date_key
GROUP BY c.customer_id
"""


def monthly_active_customers(fact: DataFrame, customers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per start month: distinct customers, rentals and the largest single customer's share."""
    rows = _fact_with_start(_fact_with_customer_id(fact, customers), calendar)
    per = rows.groupBy(F.trunc("start", "month").alias("month_start"), "customer_id").agg(
        F.count(F.lit(1)).alias("n"))
    return per.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("n").cast("long").alias("rentals"),
        (F.max("n") / F.sum("n")).alias("top_customer_share"))


MONTHLY_ACTIVE_CUSTOMERS_SQL = """
WITH per AS (
  SELECT CAST(date_trunc('month', d.date) AS DATE) AS month_start, c.customer_id, COUNT(*) AS n
  FROM loaded_rentals f JOIN customer_versions c ON f.customer_key = c.customer_key
  JOIN calendar d ON f.start_date_key = d.date_key GROUP BY 1, 2)
SELECT month_start, COUNT(*) AS active_customers, CAST(SUM(n) AS BIGINT) AS rentals, MAX(n) / SUM(n) AS top_customer_share
FROM per GROUP BY month_start
"""


def new_vs_returning_customers(fact: DataFrame, customers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per start month: first-time and returning customers and the revenue of each group."""
    rows = _fact_with_start(_fact_with_customer_id(fact, customers), calendar)
    per = rows.groupBy(F.trunc("start", "month").alias("month_start"), "customer_id").agg(
        F.sum(cents(F.col("total_rental_amount"))).alias("rev"))
    w = Window.partitionBy("customer_id")
    flagged = per.withColumn("_new", F.col("month_start") == F.min("month_start").over(w))
    return flagged.groupBy("month_start").agg(
        F.count_if("_new").alias("new_customers"),
        F.count_if(~F.col("_new")).alias("returning_customers"),
        F.coalesce(F.sum(F.when(F.col("_new"), F.col("rev"))), F.lit(0)).cast("double").alias("new_revenue"),
        F.coalesce(F.sum(F.when(~F.col("_new"), F.col("rev"))), F.lit(0)).cast("double").alias("returning_revenue"))


NEW_VS_RETURNING_CUSTOMERS_SQL = f"""
WITH per AS (
  SELECT CAST(date_trunc('month', d.date) AS DATE) AS month_start, c.customer_id, SUM({_CENTS_SQL}) AS rev
  FROM loaded_rentals f JOIN customer_versions c ON f.customer_key = c.customer_key
  JOIN calendar d ON f.start_date_key = d.date_key GROUP BY 1, 2),
fl AS (SELECT *, month_start = MIN(month_start) OVER (PARTITION BY customer_id) AS is_new FROM per)
SELECT month_start, COUNT(*) FILTER (WHERE is_new) AS new_customers,
       COUNT(*) FILTER (WHERE NOT is_new) AS returning_customers,
       CAST(COALESCE(SUM(rev) FILTER (WHERE is_new), 0) AS DOUBLE) AS new_revenue,
       CAST(COALESCE(SUM(rev) FILTER (WHERE NOT is_new), 0) AS DOUBLE) AS returning_revenue
FROM fl GROUP BY month_start
"""


def customer_location_affinity(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer: rentals, most used pickup location (ties: smallest key), its share, distinct locations."""
    per = (_fact_with_customer_id(fact, customers)
           .groupBy("customer_id", "pickup_location_key").agg(F.count(F.lit(1)).alias("n")))
    agg = per.groupBy("customer_id").agg(
        F.sum("n").cast("long").alias("rentals"),
        F.min_by("pickup_location_key", F.struct((-F.col("n")).alias("n"), F.col("pickup_location_key"))).alias(
            "favourite_location_key"),
        F.max("n").alias("_top"),
        F.count("pickup_location_key").alias("locations"))
    return agg.select("customer_id", "rentals", "favourite_location_key",
                      (F.col("_top") / F.col("rentals")).alias("favourite_share"), "locations")


CUSTOMER_LOCATION_AFFINITY_SQL = """
WITH per AS (
  SELECT c.customer_id, f.pickup_location_key, COUNT(*) AS n
  FROM loaded_rentals f JOIN customer_versions c ON f.customer_key = c.customer_key GROUP BY 1, 2),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY n DESC, pickup_location_key) AS rn FROM per)
SELECT customer_id, CAST(SUM(n) AS BIGINT) AS rentals,
       MAX(CASE WHEN rn = 1 THEN pickup_location_key END) AS favourite_location_key,
       MAX(n) / SUM(n) AS favourite_share, COUNT(pickup_location_key) AS locations
FROM ranked GROUP BY customer_id
"""


def rentals_with_version_at_start(raw: DataFrame, customers: DataFrame) -> DataFrame:
    """Each rental with the customer version valid at midnight of its start date (NULLs when none).

    An equi-join on customer id with the validity interval as a join condition; a customer's
    versions are few, and adaptive execution splits a customer that holds many rentals.
    """
    from starload.functions import exact_date
    rentals = raw.filter(F.col("customer_id").isNotNull()).select(
        "rental_id", "customer_id", "batch_date", "received_at",
        exact_date(F.col("rental_period.start_date")).alias("start_date")).filter(F.col("start_date").isNotNull())
    v = customers.select(F.col("customer_id").alias("_cid"), "customer_key", "name", "effective_date", "end_date")
    s = F.col("start_date").cast("timestamp_ntz")
    cond = ((F.col("customer_id") == F.col("_cid")) & (F.col("effective_date") <= s)
            & (F.col("end_date").isNull() | (s < F.col("end_date"))))
    return rentals.join(v, cond, "left").select("rental_id", "customer_id", "batch_date", "received_at",
                                                "start_date", "customer_key", "name")


RENTALS_WITH_VERSION_AT_START_SQL = """
WITH r AS (
  SELECT rental_id, customer_id, batch_date, received_at,
         CASE WHEN regexp_full_match(rental_period.start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(try_strptime(rental_period.start_date, '%Y-%m-%d') AS DATE) END AS start_date
  FROM rental_records WHERE customer_id IS NOT NULL)
SELECT r.rental_id, r.customer_id, r.batch_date, r.received_at, r.start_date, v.customer_key, v.name
FROM r LEFT JOIN customer_versions v ON r.customer_id = v.customer_id
  AND v.effective_date <= CAST(r.start_date AS TIMESTAMP)
  AND (v.end_date IS NULL OR CAST(r.start_date AS TIMESTAMP) < v.end_date)
WHERE r.start_date IS NOT NULL
"""
