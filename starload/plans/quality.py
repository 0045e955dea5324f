"""Data-quality audits over raw rentals and the warehouse tables.

Raw-rental audits aggregate first (per name, per id, per batch) and only then join or rank,
so a hot customer or location is combined map-side. Resend tracking works per rental id,
whose rows are few. Warehouse checks are grouped counts and anti-joins on keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions import exact_date, fold_apostrophe_nfc, fold_location_name
from starload.session import filed

LATE_DAYS = 7


def _has_id() -> Column:
    return F.col("rental_id").isNotNull() & (F.col("rental_id") != "")


def unmatched_cars(raw: DataFrame, cars: DataFrame) -> DataFrame:
    """(make, model, year) in the rentals matching no car exactly, with row counts."""
    triples = (raw.select(F.col("car.make").alias("make"), F.col("car.model").alias("model"),
                          F.col("car.year").alias("year"))
               .dropna().groupBy("make", "model", "year").agg(F.count(F.lit(1)).alias("rows")))
    return triples.join(cars.select("make", "model", "year"), ["make", "model", "year"], "left_anti")


UNMATCHED_CARS_SQL = """
SELECT car.make AS make, car.model AS model, car.year AS year, COUNT(*) AS rows
FROM rental_records r
WHERE car.make IS NOT NULL AND car.model IS NOT NULL AND car.year IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cars c WHERE c.make = r.car.make AND c.model = r.car.model AND c.year = r.car.year)
GROUP BY 1, 2, 3
"""


def _role_names(raw: DataFrame) -> DataFrame:
    return raw.select(F.explode(F.array(
        F.struct(F.lit("pickup").alias("role"), F.col("rental_location.pickup_location").alias("location_name")),
        F.struct(F.lit("dropoff").alias("role"), F.col("rental_location.dropoff_location").alias("location_name"))
    )).alias("r")).select("r.*").filter(F.col("location_name").isNotNull())


def unmatched_location_names(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Per role, location names matching no dimension name exactly, with counts and a folded-name hint.

    The hint folds with NFC, lower case, trimming and apostrophe removal; folding runs on the
    distinct unmatched names only.
    """
    names = _role_names(raw).groupBy("role", "location_name").agg(F.count(F.lit(1)).alias("rows"))
    unmatched = names.join(locations.select("location_name"), "location_name", "left_anti")
    folded_dim = (locations.select(fold_apostrophe_nfc(F.col("location_name")).alias("_fold"), "location_key")
                  .groupBy("_fold").agg(F.min("location_key").alias("folded_match")))
    return (unmatched.withColumn("_fold", fold_apostrophe_nfc(F.col("location_name")))
            .join(folded_dim, "_fold", "left")
            .select("role", "location_name", "rows", "folded_match"))


def location_name_reconcile(raw: DataFrame, locations: DataFrame, max_distance: int = 3) -> DataFrame:
    """For each unmatched rental location name, the nearest dimension location by edit distance.

    Names are folded (NFKD, no combining marks or apostrophes, lower case, trimmed, single
    spaces). Dimension names are cut into ``max_distance`` + 1 pieces. So many edits leave one piece
    whole and shift it by at most ``max_distance`` places, so names meet through an equi-join on
    length, piece number and piece text.
    """
    per_row = raw.select(F.array_distinct(F.array_compact(F.array(
        F.col("rental_location.pickup_location"), F.col("rental_location.dropoff_location")))).alias("names"))
    named = per_row.select(F.explode("names").alias("location_name")) \
        .groupBy("location_name").agg(F.count(F.lit(1)).alias("rows"))
    cand = (named.join(locations.select("location_name"), "location_name", "left_anti")
            .withColumn("_fold", fold_location_name(F.col("location_name"))))

    def explode_range(df: DataFrame, name: str, low, high) -> DataFrame:
        return df.withColumn(name, F.explode(F.sequence(low, high)))

    start, end = (F.floor(F.col("_len") * (F.col("_piece") + i) / (max_distance + 1)).cast("int") for i in (0, 1))
    most = F.lit(max_distance)
    dim = (locations.select("location_key", fold_location_name(F.col("location_name")).alias("_dfold"))
           .withColumn("_len", F.length("_dfold")))
    dim = explode_range(dim, "_piece", F.lit(0), most).withColumn("_text", F.substring("_dfold", start + 1, end - start))
    probes = explode_range(cand, "_len", F.greatest(F.length("_fold") - most, F.lit(0)), F.length("_fold") + most)
    probes = explode_range(explode_range(probes, "_piece", F.lit(0), most), "_shift", -most, most)
    probes = (probes.filter(start + F.col("_shift") >= 0)
              .withColumn("_text", F.substring("_fold", start + F.col("_shift") + 1, end - start)))
    pairs = (probes.join(dim, ["_len", "_piece", "_text"])
             .select("location_name", "_fold", "location_key", "_dfold").distinct()
             .withColumn("_dist", F.levenshtein("_fold", "_dfold", max_distance))
             .filter(F.col("_dist") >= 0))
    best = pairs.groupBy("location_name").agg(
        F.min(F.struct("_dist", "location_key")).alias("_b"))
    return (cand.join(best, "location_name", "left")
            .select("location_name", F.col("_b.location_key").alias("suggested_key"),
                    F.col("_b._dist").cast("int").alias("distance"), "rows"))


def late_rentals(raw: DataFrame, days: int = LATE_DAYS) -> DataFrame:
    """Per batch and pickup location text, rows reported more than ``days`` after they started."""
    start = exact_date(F.col("rental_period.start_date"))
    lag = F.datediff(F.col("batch_date"), start)
    late = raw.select("batch_date", F.col("rental_location.pickup_location").alias("pickup_location"),
                      lag.alias("lag_days")).filter(F.col("lag_days") > days)
    return late.groupBy("batch_date", "pickup_location").agg(
        F.count(F.lit(1)).alias("late_rows"), F.max("lag_days").cast("int").alias("max_lag_days"))


LATE_RENTALS_SQL = """
WITH r AS (
  SELECT batch_date, rental_location.pickup_location AS pickup_location,
         batch_date - CASE WHEN regexp_full_match(rental_period.start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                           THEN TRY_CAST(try_strptime(rental_period.start_date, '%Y-%m-%d') AS DATE) END AS lag_days
  FROM rental_records)
SELECT batch_date, pickup_location, COUNT(*) AS late_rows, CAST(MAX(lag_days) AS INTEGER) AS max_lag_days
FROM r WHERE lag_days > 7 GROUP BY 1, 2
"""


def batch_volume_trend(raw: DataFrame) -> DataFrame:
    """Per batch day: rows, distinct rentals, resent rows, late rows and a seven-batch moving average.

    A row is resent when its rental id was already seen in an earlier batch. The moving
    average runs over one row per batch day.
    """
    start = exact_date(F.col("rental_period.start_date"))
    base = raw.select("batch_date", F.when(_has_id(), F.col("rental_id")).alias("rid"),
                      (F.datediff(F.col("batch_date"), start) > LATE_DAYS).alias("_late"))
    per_id_batch = base.filter(F.col("rid").isNotNull()).groupBy("rid", "batch_date").agg(F.count(F.lit(1)).alias("n"))
    first = Window.partitionBy("rid")
    resent = (per_id_batch.withColumn("_first", F.min("batch_date").over(first))
              .filter(F.col("batch_date") > F.col("_first"))
              .groupBy("batch_date").agg(F.sum("n").cast("long").alias("resent")))
    per = base.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("rid").alias("distinct_rentals"),
        F.count_if(F.coalesce(F.col("_late"), F.lit(False))).alias("late"))
    w = Window.orderBy("batch_date").rowsBetween(-6, Window.currentRow)
    return (per.join(resent, "batch_date", "left")
            .select("batch_date", "rows", "distinct_rentals",
                    F.coalesce(F.col("resent"), F.lit(0)).cast("long").alias("resent"), "late",
                    F.avg(F.col("rows").cast("double")).over(w).alias("rows_7d_avg")))


BATCH_VOLUME_TREND_SQL = """
WITH b AS (
  SELECT batch_date, CASE WHEN rental_id <> '' THEN rental_id END AS rid,
         COALESCE(batch_date - CASE WHEN regexp_full_match(rental_period.start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN TRY_CAST(try_strptime(rental_period.start_date, '%Y-%m-%d') AS DATE) END > 7, FALSE) AS late
  FROM rental_records),
f AS (SELECT rid, MIN(batch_date) AS first_batch FROM b WHERE rid IS NOT NULL GROUP BY rid),
per AS (
  SELECT b.batch_date, COUNT(*) AS rows, COUNT(DISTINCT b.rid) AS distinct_rentals,
         COUNT(*) FILTER (WHERE b.batch_date > f.first_batch) AS resent, COUNT(*) FILTER (WHERE late) AS late
  FROM b LEFT JOIN f ON b.rid = f.rid GROUP BY b.batch_date)
SELECT batch_date, rows, distinct_rentals, resent, late,
       AVG(CAST(rows AS DOUBLE)) OVER (ORDER BY batch_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rows_7d_avg
FROM per
"""


def duplicate_rental_ids(raw: DataFrame) -> DataFrame:
    """Rental ids on more than one row: rows, batches, exact repeats, distinct amounts, first and last batch.

    Ids are counted first, so that whole rows are compared only where an id repeats.
    """
    cols, rows = raw.columns, raw.filter(_has_id())
    repeated = filed(rows.groupBy("rental_id").count().filter("count > 1").select("rental_id"), "repeated_ids")
    full = rows.join(repeated, "rental_id", "left_semi").groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    per = full.groupBy("rental_id").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count_distinct("batch_date").alias("batches"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("exact_repeats"),
        F.count_distinct("amount").alias("distinct_amounts"),
        F.min("batch_date").alias("first_batch"), F.max("batch_date").alias("last_batch"))
    return per.filter(F.col("rows") > 1)


DUPLICATE_RENTAL_IDS_SQL = """
WITH full_rows AS (
  SELECT rental_id, customer_id, car, rental_period, rental_location, amount, quantity, batch_date, received_at,
         COUNT(*) AS n
  FROM rental_records WHERE rental_id IS NOT NULL AND rental_id <> ''
  GROUP BY ALL)
SELECT rental_id, CAST(SUM(n) AS BIGINT) AS rows, COUNT(DISTINCT batch_date) AS batches,
       CAST(SUM(n) - COUNT(*) AS BIGINT) AS exact_repeats, COUNT(DISTINCT amount) AS distinct_amounts,
       MIN(batch_date) AS first_batch, MAX(batch_date) AS last_batch
FROM full_rows GROUP BY rental_id HAVING SUM(n) > 1
"""


def amount_corrections(raw: DataFrame) -> DataFrame:
    """Rentals whose amount changed between the first and the latest arrival.

    First is the earliest ``received_at`` and latest the latest; ties go to the larger amount.
    """
    rows = raw.filter(_has_id() & F.col("amount").isNotNull())
    per = rows.groupBy("rental_id").agg(
        F.min_by(F.struct("amount", "batch_date"),
                 F.struct("received_at", (-F.col("amount")).alias("a"), "batch_date")).alias("f"),
        F.max_by(F.struct("amount", "batch_date"), F.struct("received_at", "amount", "batch_date")).alias("l"))
    return (per.filter(F.col("f.amount") != F.col("l.amount"))
            .select("rental_id", F.col("f.amount").alias("first_amount"), F.col("l.amount").alias("latest_amount"),
                    (F.col("l.amount") - F.col("f.amount")).alias("delta"),
                    F.col("f.batch_date").alias("first_batch"), F.col("l.batch_date").alias("latest_batch")))


AMOUNT_CORRECTIONS_SQL = """
WITH r AS (SELECT * FROM rental_records WHERE rental_id IS NOT NULL AND rental_id <> '' AND amount IS NOT NULL),
f AS (SELECT rental_id, amount, batch_date FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY rental_id ORDER BY received_at, amount DESC) AS rn FROM r) WHERE rn = 1),
l AS (SELECT rental_id, amount, batch_date FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY rental_id ORDER BY received_at DESC, amount DESC) AS rn FROM r) WHERE rn = 1)
SELECT f.rental_id, f.amount AS first_amount, l.amount AS latest_amount, l.amount - f.amount AS delta,
       f.batch_date AS first_batch, l.batch_date AS latest_batch
FROM f JOIN l ON f.rental_id = l.rental_id WHERE f.amount <> l.amount
"""


def approx_distinct_customers_per_location(raw: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per pickup location text (relative std. dev. ``rsd``)."""
    return (raw.select(F.col("rental_location.pickup_location").alias("pickup_location"), "customer_id")
            .dropna().groupBy("pickup_location")
            .agg(F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
                 F.count(F.lit(1)).alias("rows")))


def approx_amount_quantiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amount per make (rank error about 1/accuracy)."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (raw.select(F.col("car.make").alias("make"), "amount").dropna()
            .groupBy("make").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("make", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


# Warehouse checks ---------------------------------------------------------------------------

def _column_violations(df: DataFrame, table: str, column: str) -> DataFrame:
    counts = df.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("rows"))
    return (counts.filter(F.col("_v").isNull() | (F.col("rows") > 1))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.when(F.col("_v").isNull(), F.lit("null")).otherwise(F.lit("duplicate")).alias("rule"),
                    F.col("_v").cast("string").alias("value"), "rows"))


def key_constraint_check(locations: DataFrame, cars: DataFrame, calendar: DataFrame, customers: DataFrame,
                         fact: DataFrame) -> DataFrame:
    """Primary-key, unique and not-null violations as the warehouse schema declares them."""
    checks = [
        (locations, "locations", "location_key"), (locations, "locations", "location_id"),
        (cars, "cars", "car_key"), (cars, "cars", "car_id"),
        (calendar, "calendar", "date_key"), (calendar, "calendar", "date"),
        (customers, "customer_versions", "customer_key"),
        (customers.filter(F.col("is_current")), "customer_versions", "customer_id"),
        (fact, "loaded_rentals", "rental_id"),
    ]
    out = None
    for df, table, col in checks:
        part = _column_violations(df.select(col), table, col)
        out = part if out is None else out.unionByName(part)
    return out


KEY_CONSTRAINT_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, CASE WHEN {c} IS NULL THEN 'null' ELSE 'duplicate' END AS rule,
       CAST({c} AS VARCHAR) AS value, COUNT(*) AS rows
FROM {t} {w} GROUP BY {c} HAVING {c} IS NULL OR COUNT(*) > 1"""
    for t, c, w in [("locations", "location_key", ""), ("locations", "location_id", ""), ("cars", "car_key", ""),
                    ("cars", "car_id", ""), ("calendar", "date_key", ""), ("calendar", "date", ""),
                    ("customer_versions", "customer_key", ""), ("customer_versions", "customer_id", "WHERE is_current"),
                    ("loaded_rentals", "rental_id", "")])

FACT_FOREIGN_KEYS = [
    ("customer_key", "customer_versions", "customer_key"),
    ("car_key", "cars", "car_key"),
    ("pickup_location_key", "locations", "location_key"),
    ("dropoff_location_key", "locations", "location_key"),
    ("start_date_key", "calendar", "date_key"),
    ("end_date_key", "calendar", "date_key"),
]


def foreign_key_check(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact key values that point to no dimension row, with the number of fact rows carrying each."""
    out = None
    for key, dim_name, dim_key in FACT_FOREIGN_KEYS:
        counts = fact.groupBy(F.col(key).cast("long").alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
        known = dims[dim_name].select(F.col(dim_key).cast("long").alias("key_value"))
        part = counts.join(known, "key_value", "left_anti").select(
            F.lit(key).alias("key_name"), "key_value", "rows")
        out = part if out is None else out.unionByName(part)
    return out


FOREIGN_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{k}' AS key_name, CAST(f.{k} AS BIGINT) AS key_value, COUNT(*) AS rows FROM loaded_rentals f
WHERE NOT EXISTS (SELECT 1 FROM {d} x WHERE x.{dk} = f.{k}) GROUP BY f.{k}"""
    for k, d, dk in FACT_FOREIGN_KEYS)


def fact_preview(fact: DataFrame, n: int = 5) -> DataFrame:
    """The first n fact rows by rental_id (binary order), then batch_date: a repeatable preview."""
    rest = [c for c in fact.columns if c not in ("rental_id", "batch_date")]
    return fact.orderBy(F.col("rental_id").asc_nulls_first(), "batch_date", *rest).limit(n)


def loaded_fact_dedup(fact: DataFrame) -> DataFrame:
    """One row per distinct full fact row with the number of copies."""
    cols = fact.columns
    return fact.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).select(*cols, "copies")


LOADED_FACT_DEDUP_SQL = """
SELECT *, COUNT(*) AS copies FROM loaded_rentals GROUP BY ALL
"""


FACT_PREVIEW_SQL = """
SELECT * FROM loaded_rentals
ORDER BY rental_id, batch_date, customer_key, car_key, pickup_location_key, dropoff_location_key, start_date_key,
         end_date_key, amount, quantity, rental_duration_days, total_rental_amount, average_daily_rental_amount,
         is_long_rental
LIMIT 5
"""
