"""From raw nested rentals to star-schema fact rows.

The chain is one lazy plan: completeness filter, flattening, date parsing and measures,
six left lookups, then a drop of rows with any unresolved key. Counting and auditing use
*match counts* (how many dimension rows a business value matches) instead of the
multiplying joins, so one pass over the rentals yields resolved, loaded and missing counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions import (
    average_daily_rental_amount,
    exact_date,
    is_long_rental,
    rental_duration_days,
    total_rental_amount,
)
from starload.operators.lookup import lookup_key, spread_frequent
from starload.operators.scd2 import scd2_current
from starload.session import stored

# The eleven mandatory leaves of a raw rental; a NULL parent struct fails them too.
MANDATORY_FIELDS = [
    "rental_id", "customer_id", "car.make", "car.model", "car.year",
    "rental_period.start_date", "rental_period.end_date",
    "rental_location.pickup_location", "rental_location.dropoff_location",
    "amount", "quantity",
]

KEY_NAMES = ["customer_key", "car_key", "pickup_location_key", "dropoff_location_key",
             "start_date_key", "end_date_key"]
# Reject reasons, in the order a row's first unresolved key is reported.
MISSING_REASONS = ["missing_customer", "missing_car", "missing_pickup", "missing_dropoff",
                   "missing_start_date", "missing_end_date"]


@dataclass
class Dimensions:
    """The four dimensions a rental is resolved against."""

    locations: DataFrame
    cars: DataFrame
    calendar: DataFrame
    customers: DataFrame | None = None  # full customer dimension; lookups use its current rows
    # Alternatively, per-day snapshots (customer_id, customer_key, is_current, day): a rental
    # then takes the versions current after its own batch day's merge.
    customers_by_day: DataFrame | None = None
    # Or a replay timeline (see starload.operators.scd2.scd2_replay_timeline): a rental then
    # takes the versions current after its batch day's merge, found by an equi-join on
    # customer_id with the version's validity as the join condition.
    customer_timeline: DataFrame | None = None

    def current_customers(self) -> DataFrame:
        return scd2_current(self.customers)

    def customer_lookup(self):
        if self.customer_timeline is not None:
            return {}, None  # resolved separately, see _lookup_customer_in_timeline
        if self.customers_by_day is not None:
            return ({"customer_id": "customer_id", "batch_date": "day"},
                    self.customers_by_day.filter(F.col("is_current")))
        return {"customer_id": "customer_id"}, self.current_customers()


def is_complete() -> Column:
    """True when every mandatory leaf is non-NULL; empty text, zero and negatives pass."""
    cond = F.lit(True)
    for path in MANDATORY_FIELDS:
        cond = cond & F.col(path).isNotNull()
    return cond


def drop_incomplete(raw: DataFrame) -> DataFrame:
    return raw.filter(is_complete())


def flatten_rentals(raw: DataFrame) -> DataFrame:
    """Lift nested fields to flat columns and parse the dates (exact ``yyyy-MM-dd`` only)."""
    extra = [c for c in ("batch_date", "received_at") if c in raw.columns]
    return raw.select(
        "rental_id", "customer_id",
        F.col("car.make").alias("make"), F.col("car.model").alias("model"), F.col("car.year").alias("year"),
        F.col("rental_period.start_date").alias("start_text"), F.col("rental_period.end_date").alias("end_text"),
        F.col("rental_location.pickup_location").alias("pickup_location"),
        F.col("rental_location.dropoff_location").alias("dropoff_location"),
        "amount", "quantity", *extra,
    ).withColumn("start_date", exact_date(F.col("start_text"))) \
     .withColumn("end_date", exact_date(F.col("end_text")))


def add_measures(flat: DataFrame) -> DataFrame:
    """Duration, total, average daily amount and long-rental flag."""
    days = rental_duration_days(F.col("start_date"), F.col("end_date"))
    return (flat.withColumn("rental_duration_days", days)
            .withColumn("total_rental_amount", total_rental_amount(F.col("amount"), F.col("quantity")))
            .withColumn("average_daily_rental_amount",
                        average_daily_rental_amount(F.col("total_rental_amount"), F.col("rental_duration_days")))
            .withColumn("is_long_rental", is_long_rental(F.col("rental_duration_days"))))


def _lookups(dims: Dimensions):
    """(df column(s) -> dim column(s), dim table, key, output name) for the six keys, in reason order."""
    on, customers = dims.customer_lookup()
    return [
        (on, customers, "customer_key", "customer_key"),
        ({"make": "make", "model": "model", "year": "year"}, dims.cars, "car_key", "car_key"),
        ({"pickup_location": "location_name"}, dims.locations, "location_key", "pickup_location_key"),
        ({"dropoff_location": "location_name"}, dims.locations, "location_key", "dropoff_location_key"),
        ({"start_date": "date"}, dims.calendar, "date_key", "start_date_key"),
        ({"end_date": "date"}, dims.calendar, "date_key", "end_date_key"),
    ]


def resolve_keys(flat: DataFrame, dims: Dimensions, by_batch: bool = False) -> DataFrame:
    """Attach all six keys with left lookups; misses keep the row with a NULL key.

    Customers, the only large dimension, come last: rows that are shuffled to them then carry keys instead of names.
    ``by_batch`` is for rows that are dropped if a key is missing: most misses are dropped on the way, and each batch's rows
    are brought together. Dates are then looked up at the end, as their keys would only travel beside them.
    """
    out = flat
    customer, *others = _lookups(dims)
    dates = others[-2:] if by_batch else []
    for on, dim, key, name in others[:len(others) - len(dates)]:
        out = lookup_key(out, dim, on, key, name)
    if by_batch:
        out = out.dropna(subset=["start_date", "end_date"])
    if dims.customer_timeline is not None:
        out = _lookup_customer_in_timeline(out, dims.customer_timeline)
    else:
        on, dim, key, name = customer
        out, dim = spread_frequent(out, dim, "customer_id", "rental_id")
        out = lookup_key(out, dim, {**on, "_part": "_part"}, key, name).drop("_part")
    if by_batch:
        out = drop_unresolved(out, KEY_NAMES[:4]).hint("rebalance", "batch_date")
    for on, dim, key, name in dates:
        out = lookup_key(out, dim, on, key, name)
    return out


def _lookup_customer_in_timeline(df: DataFrame, timeline: DataFrame) -> DataFrame:
    """customer_key of every version current right after the merge of the row's batch day."""
    from starload.operators.scd2 import as_of_midnight
    df, timeline = spread_frequent(df, timeline, "customer_id", "rental_id")
    versions = timeline.filter(F.col("_from").isNotNull() | F.col("_orig_current")).select(
        F.col("customer_id").alias("_cid"), F.col("_part").alias("_cpart"), "customer_key", F.col("_from").alias("_vfrom"),
        F.col("_closed").alias("_vclosed"))
    day = F.col("batch_date")
    cond = ((F.col("customer_id") == F.col("_cid")) & (F.col("_part") == F.col("_cpart"))
            & (F.col("_vfrom").isNull() | (F.col("_vfrom") <= day))
            & (F.col("_vclosed").isNull() | (F.col("_vclosed") > as_of_midnight(day))))
    return df.join(versions, cond, "left").drop("_cid", "_part", "_cpart", "_vfrom", "_vclosed")


def add_match_counts(flat: DataFrame, dims: Dimensions) -> DataFrame:
    """For each key add ``<key>_n``: how many dimension rows match (0 for a miss), without multiplying rows.

    Customers come last, as in :func:`resolve_keys`.
    """
    out = flat
    customer, *others = _lookups(dims)
    for on, dim, _key, name in [*others, customer]:
        counts = (dim.groupBy(*[F.col(d).alias(c) for c, d in on.items()])
                  .agg(F.count(F.lit(1)).alias(f"{name}_n")))
        if name == "customer_key":
            # Stored, so that Spark can split a customer with very many rentals in the join.
            out, counts = spread_frequent(out, stored(counts), "customer_id", "rental_id")
            on = {**on, "_part": "_part"}
        out = out.join(counts, list(on), "left").withColumn(f"{name}_n", F.coalesce(F.col(f"{name}_n"), F.lit(0)))
    return out.drop("_part")


def rental_measures(raw: DataFrame) -> DataFrame:
    """Per complete raw rental: parsed dates and derived measures."""
    return add_measures(flatten_rentals(drop_incomplete(raw))).select(
        "rental_id", "batch_date", "received_at", "start_date", "end_date", "rental_duration_days",
        "total_rental_amount", "average_daily_rental_amount", "is_long_rental")


def rental_key_resolution(raw: DataFrame, dims: Dimensions) -> DataFrame:
    """Complete rentals, flattened, with all six keys; misses keep NULL keys for inspection."""
    flat = flatten_rentals(drop_incomplete(raw))
    return resolve_keys(flat, dims).select(
        "rental_id", "customer_id", "make", "model", "year", "pickup_location", "dropoff_location",
        "batch_date", *KEY_NAMES)


def lookup_customer_key(df: DataFrame, customers: DataFrame) -> DataFrame:
    """customer_key of the customer's current version(s), matched on customer_id."""
    return lookup_key(df, scd2_current(customers), ["customer_id"], "customer_key")


def lookup_car_key(df: DataFrame, cars: DataFrame) -> DataFrame:
    """car_key matched on make, model and year together."""
    return lookup_key(df, cars, ["make", "model", "year"], "car_key")


def lookup_pickup_location_key(df: DataFrame, locations: DataFrame) -> DataFrame:
    return lookup_key(df, locations, {"pickup_location": "location_name"}, "location_key", "pickup_location_key")


def lookup_dropoff_location_key(df: DataFrame, locations: DataFrame) -> DataFrame:
    return lookup_key(df, locations, {"dropoff_location": "location_name"}, "location_key", "dropoff_location_key")


def lookup_start_date_key(df: DataFrame, calendar: DataFrame) -> DataFrame:
    return lookup_key(df, calendar, {"start_date": "date"}, "date_key", "start_date_key")


def lookup_end_date_key(df: DataFrame, calendar: DataFrame) -> DataFrame:
    return lookup_key(df, calendar, {"end_date": "date"}, "date_key", "end_date_key")


def drop_unresolved(df: DataFrame, keys: list[str] = KEY_NAMES) -> DataFrame:
    """Keep rows where every lookup found a key."""
    return df.dropna(subset=list(keys))


def fact_columns() -> list[Column]:
    """The stored fact columns in table order, typed as the fact table declares them."""
    from starload.schemas import RENTALS_FACT_STORED
    return [F.col(f.name).cast(f.dataType) for f in RENTALS_FACT_STORED.fields]


def project_fact(df: DataFrame) -> DataFrame:
    return df.select(*fact_columns())


def build_rentals_fact(raw: DataFrame, dims: Dimensions, by_batch: bool = False) -> DataFrame:
    """Validate, derive measures, resolve the six keys and drop rows with any unresolved key.

    The keys are attached with left lookups first and misses dropped afterwards, so the same
    plan can count misses (see :func:`unresolved_key_counts`) before they are dropped. With
    ``by_batch`` each batch's rows are brought together for a write, before measures widen them.
    """
    keyed = drop_unresolved(resolve_keys(flatten_rentals(drop_incomplete(raw)), dims, by_batch))
    # Measures follow from columns that are there anyway, so they needn't travel through the lookups.
    return project_fact(add_measures(keyed))


def rental_rejects(raw: DataFrame, dims: Dimensions) -> DataFrame:
    """Every raw row that does not reach the fact table, with its reason and number of missing keys."""
    flat = flatten_rentals(raw).withColumn("_complete", is_complete_flat())
    counted = add_match_counts(flat, dims)
    missing = [F.col(f"{k}_n") == 0 for k in KEY_NAMES]
    reason = F.when(~F.col("_complete"), F.lit("incomplete"))
    for m, r in zip(missing, MISSING_REASONS):
        reason = reason.when(m, F.lit(r))
    n_missing = sum((m.cast("int") for m in missing), F.lit(0))
    return (counted.select("rental_id", "customer_id", "batch_date", "received_at",
                           reason.alias("reason"),
                           F.when(F.col("_complete"), n_missing).otherwise(F.lit(0)).cast("int").alias("missing_keys"))
            .filter(F.col("reason").isNotNull()))


def is_complete_flat() -> Column:
    """Completeness on flattened columns (see :data:`MANDATORY_FIELDS`)."""
    cond = F.lit(True)
    for c in ["rental_id", "customer_id", "make", "model", "year", "start_text", "end_text",
              "pickup_location", "dropoff_location", "amount", "quantity"]:
        cond = cond & F.col(c).isNotNull()
    return cond


def batch_quality(raw: DataFrame, dims: Dimensions) -> DataFrame:
    """Every per-batch load, key-miss and business-rule count in one pass over the raw rentals.

    :func:`load_row_counts`, :func:`unresolved_key_counts` and :func:`business_rule_check`
    select from this, so asking for all of them costs one scan and one aggregation.
    ``rows_loaded`` is the product of the six match counts summed over resolved rows, which
    equals the number of fact rows the multiplying joins produce, without producing them.
    """
    flat = flatten_rentals(raw).withColumn("_complete", is_complete_flat())
    counted = add_match_counts(flat, dims)
    complete = F.col("_complete")
    product = F.lit(1).cast("long")
    for k in KEY_NAMES:
        product = product * F.col(f"{k}_n")
    resolved = complete & (product > 0)
    days = F.datediff(F.col("end_date"), F.col("start_date"))
    return counted.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(complete).alias("rows_complete"),
        F.count_if(resolved).alias("rows_resolved"),
        F.coalesce(F.sum(F.when(resolved, product)), F.lit(0)).cast("long").alias("rows_loaded"),
        *[F.count_if(complete & (F.col(f"{k}_n") == 0)).alias(r) for k, r in zip(KEY_NAMES, MISSING_REASONS)],
        F.count_if(complete & F.col("start_date").isNull()).alias("bad_start_date"),
        F.count_if(complete & F.col("end_date").isNull()).alias("bad_end_date"),
        F.count_if(complete & (days < 0)).alias("negative_duration"),
        F.count_if(complete & (days == 0)).alias("zero_duration"),
        F.count_if(complete & (F.col("amount") <= 0)).alias("nonpositive_amount"),
        F.count_if(complete & (F.col("quantity") <= 0)).alias("nonpositive_quantity"),
        F.count_if(complete & (F.col("rental_id") == "")).alias("empty_rental_id"),
    )


RULE_COLUMNS = ["bad_start_date", "bad_end_date", "negative_duration", "zero_duration", "nonpositive_amount",
                "nonpositive_quantity", "empty_rental_id"]


def load_row_counts_from(quality: DataFrame) -> DataFrame:
    return quality.select(
        "batch_date", "rows_read", "rows_complete",
        (F.col("rows_read") - F.col("rows_complete")).alias("dropped_incomplete"),
        "rows_resolved",
        (F.col("rows_complete") - F.col("rows_resolved")).alias("dropped_unresolved"),
        "rows_loaded")


def unresolved_key_counts_from(quality: DataFrame) -> DataFrame:
    return quality.filter(F.col("rows_complete") > 0).select("batch_date", *MISSING_REASONS)


def business_rule_check_from(quality: DataFrame) -> DataFrame:
    return quality.filter(F.col("rows_complete") > 0).select("batch_date", *RULE_COLUMNS)


def unresolved_key_counts(raw: DataFrame, dims: Dimensions) -> DataFrame:
    """Per batch: complete rows whose lookup misses, one count per key; a row can count under several."""
    return unresolved_key_counts_from(batch_quality(raw, dims))


def load_row_counts(raw: DataFrame, dims: Dimensions) -> DataFrame:
    """Per batch: rows read, complete, resolved and loaded, and the rows dropped at each filter."""
    return load_row_counts_from(batch_quality(raw, dims))


def business_rule_check(raw: DataFrame) -> DataFrame:
    """Per batch, complete rows breaking business rules that still load; a row may count under several.

    Needs no dimension, so it aggregates the raw rows directly.
    """
    flat = flatten_rentals(drop_incomplete(raw))
    days = F.datediff(F.col("end_date"), F.col("start_date"))
    return flat.groupBy("batch_date").agg(
        F.count_if(F.col("start_date").isNull()).alias("bad_start_date"),
        F.count_if(F.col("end_date").isNull()).alias("bad_end_date"),
        F.count_if(days < 0).alias("negative_duration"),
        F.count_if(days == 0).alias("zero_duration"),
        F.count_if(F.col("amount") <= 0).alias("nonpositive_amount"),
        F.count_if(F.col("quantity") <= 0).alias("nonpositive_quantity"),
        F.count_if(F.col("rental_id") == "").alias("empty_rental_id"),
    )


# DuckDB statements stating the same results over the raw tables --------------------------

# Exact yyyy-MM-dd parsing of a text expression, as DuckDB SQL.
def _exact_date_sql(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END")


_COMPLETE_SQL = """rental_id IS NOT NULL AND customer_id IS NOT NULL AND car.make IS NOT NULL
  AND car.model IS NOT NULL AND car.year IS NOT NULL AND rental_period.start_date IS NOT NULL
  AND rental_period.end_date IS NOT NULL AND rental_location.pickup_location IS NOT NULL
  AND rental_location.dropoff_location IS NOT NULL AND amount IS NOT NULL AND quantity IS NOT NULL"""

_FLAT_SQL = f"""SELECT rental_id, customer_id, car.make AS make, car.model AS model, car.year AS year,
    rental_location.pickup_location AS pickup_location, rental_location.dropoff_location AS dropoff_location,
    amount, quantity, batch_date, received_at,
    {_exact_date_sql('rental_period.start_date')} AS start_date,
    {_exact_date_sql('rental_period.end_date')} AS end_date,
    COALESCE({_COMPLETE_SQL}, FALSE) AS complete
  FROM rental_records"""

_KEYS_SQL = """LEFT JOIN (SELECT customer_id, customer_key FROM customer_versions WHERE is_current) cu
    ON f.customer_id = cu.customer_id
  LEFT JOIN cars ca ON f.make = ca.make AND f.model = ca.model AND f.year = ca.year
  LEFT JOIN locations p ON f.pickup_location = p.location_name
  LEFT JOIN locations d ON f.dropoff_location = d.location_name
  LEFT JOIN calendar s ON f.start_date = s.date
  LEFT JOIN calendar e ON f.end_date = e.date"""

_KEY_COLS_SQL = """cu.customer_key, ca.car_key, p.location_key AS pickup_location_key,
  d.location_key AS dropoff_location_key, s.date_key AS start_date_key, e.date_key AS end_date_key"""

_MATCH_SQL = """(SELECT COUNT(*) FROM customer_versions x WHERE x.is_current AND x.customer_id = f.customer_id) AS n_cu,
  (SELECT COUNT(*) FROM cars x WHERE x.make = f.make AND x.model = f.model AND x.year = f.year) AS n_ca,
  (SELECT COUNT(*) FROM locations x WHERE x.location_name = f.pickup_location) AS n_p,
  (SELECT COUNT(*) FROM locations x WHERE x.location_name = f.dropoff_location) AS n_d,
  (SELECT COUNT(*) FROM calendar x WHERE x.date = f.start_date) AS n_s,
  (SELECT COUNT(*) FROM calendar x WHERE x.date = f.end_date) AS n_e"""

_DURATION_SQL = "CAST(f.end_date - f.start_date AS INTEGER)"
_TOTAL_SQL = "CAST(f.amount * f.quantity AS DOUBLE)"

RENTAL_MEASURES_SQL = f"""
WITH f AS ({_FLAT_SQL})
SELECT rental_id, batch_date, received_at, start_date, end_date, {_DURATION_SQL} AS rental_duration_days,
  {_TOTAL_SQL} AS total_rental_amount,
  CASE WHEN {_DURATION_SQL} > 0
       THEN CAST(ROUND(CAST(CAST({_TOTAL_SQL} / {_DURATION_SQL} AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE)
       ELSE 0.0 END AS average_daily_rental_amount,
  COALESCE({_DURATION_SQL} > 7, FALSE) AS is_long_rental
FROM f WHERE complete
"""

RENTAL_KEY_RESOLUTION_SQL = f"""
WITH f AS ({_FLAT_SQL})
SELECT f.rental_id, f.customer_id, f.make, f.model, f.year, f.pickup_location, f.dropoff_location, f.batch_date,
  {_KEY_COLS_SQL}
FROM f {_KEYS_SQL}
WHERE f.complete
"""

RENTALS_FACT_BUILD_SQL = f"""
WITH f AS ({_FLAT_SQL})
SELECT f.rental_id, {_KEY_COLS_SQL}, f.amount, f.quantity, {_DURATION_SQL} AS rental_duration_days,
  {_TOTAL_SQL} AS total_rental_amount,
  CASE WHEN {_DURATION_SQL} > 0
       THEN CAST(ROUND(CAST(CAST({_TOTAL_SQL} / {_DURATION_SQL} AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE)
       ELSE 0.0 END AS average_daily_rental_amount,
  COALESCE({_DURATION_SQL} > 7, FALSE) AS is_long_rental, f.batch_date
FROM f {_KEYS_SQL}
WHERE f.complete AND cu.customer_key IS NOT NULL AND ca.car_key IS NOT NULL AND p.location_key IS NOT NULL
  AND d.location_key IS NOT NULL AND s.date_key IS NOT NULL AND e.date_key IS NOT NULL
"""

UNRESOLVED_KEY_COUNTS_SQL = f"""
WITH f AS ({_FLAT_SQL}), m AS (SELECT f.batch_date, {_MATCH_SQL} FROM f WHERE f.complete)
SELECT batch_date, COUNT(*) FILTER (WHERE n_cu = 0) AS missing_customer, COUNT(*) FILTER (WHERE n_ca = 0) AS missing_car,
  COUNT(*) FILTER (WHERE n_p = 0) AS missing_pickup, COUNT(*) FILTER (WHERE n_d = 0) AS missing_dropoff,
  COUNT(*) FILTER (WHERE n_s = 0) AS missing_start_date, COUNT(*) FILTER (WHERE n_e = 0) AS missing_end_date
FROM m GROUP BY batch_date
"""

LOAD_ROW_COUNTS_SQL = f"""
WITH f AS ({_FLAT_SQL}), m AS (SELECT f.batch_date, f.complete, {_MATCH_SQL} FROM f),
p AS (SELECT batch_date, complete, n_cu * n_ca * n_p * n_d * n_s * n_e AS prod FROM m)
SELECT batch_date, COUNT(*) AS rows_read, COUNT(*) FILTER (WHERE complete) AS rows_complete,
  COUNT(*) - COUNT(*) FILTER (WHERE complete) AS dropped_incomplete,
  COUNT(*) FILTER (WHERE complete AND prod > 0) AS rows_resolved,
  COUNT(*) FILTER (WHERE complete) - COUNT(*) FILTER (WHERE complete AND prod > 0) AS dropped_unresolved,
  CAST(COALESCE(SUM(prod) FILTER (WHERE complete), 0) AS BIGINT) AS rows_loaded
FROM p GROUP BY batch_date
"""

RENTAL_REJECTS_SQL = f"""
WITH f AS ({_FLAT_SQL}), m AS (SELECT f.rental_id, f.customer_id, f.batch_date, f.received_at, f.complete, {_MATCH_SQL} FROM f)
SELECT rental_id, customer_id, batch_date, received_at,
  CASE WHEN NOT complete THEN 'incomplete' WHEN n_cu = 0 THEN 'missing_customer' WHEN n_ca = 0 THEN 'missing_car'
       WHEN n_p = 0 THEN 'missing_pickup' WHEN n_d = 0 THEN 'missing_dropoff' WHEN n_s = 0 THEN 'missing_start_date'
       WHEN n_e = 0 THEN 'missing_end_date' END AS reason,
  CAST(CASE WHEN NOT complete THEN 0 ELSE (n_cu = 0)::INT + (n_ca = 0)::INT + (n_p = 0)::INT + (n_d = 0)::INT
       + (n_s = 0)::INT + (n_e = 0)::INT END AS INTEGER) AS missing_keys
FROM m
WHERE NOT complete OR n_cu = 0 OR n_ca = 0 OR n_p = 0 OR n_d = 0 OR n_s = 0 OR n_e = 0
"""

BUSINESS_RULE_CHECK_SQL = f"""
WITH f AS ({_FLAT_SQL})
SELECT batch_date, COUNT(*) FILTER (WHERE start_date IS NULL) AS bad_start_date,
  COUNT(*) FILTER (WHERE end_date IS NULL) AS bad_end_date,
  COUNT(*) FILTER (WHERE end_date < start_date) AS negative_duration,
  COUNT(*) FILTER (WHERE end_date = start_date) AS zero_duration,
  COUNT(*) FILTER (WHERE amount <= 0) AS nonpositive_amount,
  COUNT(*) FILTER (WHERE quantity <= 0) AS nonpositive_quantity,
  COUNT(*) FILTER (WHERE rental_id = '') AS empty_rental_id
FROM f WHERE complete GROUP BY batch_date
"""


def revenue_reconciliation(raw: DataFrame, dims: Dimensions) -> DataFrame:
    """Per batch: revenue received in complete rows, lost to unresolved keys, loaded, and inflated.

    ``loaded_revenue`` is what the fact table holds: a resolved row appears once per matching
    combination of dimension rows, so duplicate dimension rows inflate it; ``inflation`` is
    loaded minus (received minus unresolved). One pass with match counts, no multiplying joins.
    Amounts are each rounded to cents and summed exactly.
    """
    from starload.functions import cents
    flat = add_measures(flatten_rentals(drop_incomplete(raw)))
    counted = add_match_counts(flat, dims)
    product = F.lit(1).cast("long")
    for k in KEY_NAMES:
        product = product * F.col(f"{k}_n")
    money = cents(F.col("total_rental_amount"))
    per = counted.groupBy("batch_date").agg(
        F.sum(money).alias("received"),
        F.coalesce(F.sum(F.when(product == 0, money)), F.lit(0)).alias("unresolved"),
        F.coalesce(F.sum(F.when(product > 0, money * product)), F.lit(0)).alias("loaded"))
    return per.select(
        "batch_date", F.col("received").cast("double").alias("received_revenue"),
        F.col("unresolved").cast("double").alias("unresolved_revenue"),
        F.col("loaded").cast("double").alias("loaded_revenue"),
        (F.col("loaded") - (F.col("received") - F.col("unresolved"))).cast("double").alias("inflation"))


REVENUE_RECONCILIATION_SQL = f"""
WITH f AS ({_FLAT_SQL}),
m AS (SELECT f.batch_date, {_MATCH_SQL},
        CAST(ROUND(CAST(CAST(CAST(f.amount * f.quantity AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DECIMAL(38,2)) AS c
      FROM f WHERE f.complete),
p AS (SELECT batch_date, c, n_cu * n_ca * n_p * n_d * n_s * n_e AS prod FROM m),
loaded AS (SELECT batch_date, SUM(CAST(ROUND(CAST(CAST(total_rental_amount AS VARCHAR) AS DECIMAL(38,20)), 2)
                                  AS DECIMAL(38,2))) AS l
           FROM ({RENTALS_FACT_BUILD_SQL}) GROUP BY batch_date),
agg AS (SELECT batch_date, SUM(c) AS r, COALESCE(SUM(c) FILTER (WHERE prod = 0), 0) AS u FROM p GROUP BY batch_date)
SELECT a.batch_date, CAST(a.r AS DOUBLE) AS received_revenue, CAST(a.u AS DOUBLE) AS unresolved_revenue,
       CAST(COALESCE(l.l, 0) AS DOUBLE) AS loaded_revenue, CAST(COALESCE(l.l, 0) - (a.r - a.u) AS DOUBLE) AS inflation
FROM agg a LEFT JOIN loaded l ON a.batch_date = l.batch_date
"""
