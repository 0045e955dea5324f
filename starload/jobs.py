"""Runnable jobs: each reads the input tables from a folder and returns its result DataFrame.

Every function takes ``(spark, root)`` where ``root`` holds the Parquet tables
``rental_records``, ``customer_feed``, ``customer_versions``, ``locations``, ``cars``,
``calendar`` and ``loaded_rentals``. Jobs that store output (snapshots, fact partitions,
quarantine, audit folders) write under a fresh folder inside the session's shared
checkpoint folder and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.plans import customers as cust
from starload.plans import facts, feeds, quality, reports
from starload.sources.tables import Tables


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _dims(t: Tables) -> facts.Dimensions:
    return facts.Dimensions(locations=t.locations, cars=t.cars, calendar=t.calendar, customers=t.customer_versions)


# Reports over the loaded fact -------------------------------------------------------------

def revenue_by_pickup_location(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.revenue_by_pickup_location(t.loaded_rentals, t.locations)


def customer_rental_patterns(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.customer_rental_patterns(t.loaded_rentals, t.customer_versions)


def customer_rental_patterns_all_versions(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.customer_rental_patterns_all_versions(t.loaded_rentals, t.customer_versions)


def revenue_by_car(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.revenue_by_car(t.loaded_rentals, t.cars)


def revenue_by_period(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.revenue_by_period(t.loaded_rentals, t.calendar)


def duration_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.duration_distribution(_t(spark, root).loaded_rentals)


def pickup_dropoff_flows(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.pickup_dropoff_flows(t.loaded_rentals, t.locations)


def average_daily_amount_by_month(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.average_daily_amount_by_month(t.loaded_rentals, t.calendar)


def long_rental_trend(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.long_rental_trend(t.loaded_rentals, t.calendar)


def revenue_rollup_location_month(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.revenue_rollup_location_month(t.loaded_rentals, t.locations, t.calendar)


def running_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.running_daily_revenue(t.loaded_rentals, t.calendar)


def location_net_flow(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.location_net_flow(t.loaded_rentals, t.locations, t.calendar)


def fleet_utilization(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.fleet_utilization(t.loaded_rentals, t.cars, t.calendar)


def revenue_by_car_age(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.revenue_by_car_age(t.loaded_rentals, t.cars, t.calendar)


def top_cars_per_location(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.top_cars_per_location(t.loaded_rentals, t.cars, t.locations)


def top_customers_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.top_customers_by_revenue(t.loaded_rentals, t.customer_versions)


def one_way_share(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.one_way_share(t.loaded_rentals, t.locations)


# Customers ------------------------------------------------------------------------------

def current_customers(spark: SparkSession, root: str) -> DataFrame:
    return cust.current_customers(_t(spark, root).customer_versions)


def customer_dim_as_of(spark: SparkSession, root: str) -> DataFrame:
    moment = F.lit("2025-03-01 00:00:00").cast("timestamp_ntz")
    return cust.customer_dim_as_of(_t(spark, root).customer_versions, moment)


def customer_version_counts(spark: SparkSession, root: str) -> DataFrame:
    return cust.customer_version_counts(_t(spark, root).customer_versions)


def scd2_integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    return cust.scd2_integrity_audit(_t(spark, root).customer_versions)


def customers_without_rentals(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cust.customers_without_rentals(t.customer_versions, t.loaded_rentals)


def rental_gap_days(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cust.rental_gap_days(t.loaded_rentals, t.customer_versions, t.calendar)


def monthly_active_customers(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cust.monthly_active_customers(t.loaded_rentals, t.customer_versions, t.calendar)


def new_vs_returning_customers(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cust.new_vs_returning_customers(t.loaded_rentals, t.customer_versions, t.calendar)


def customer_location_affinity(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cust.customer_location_affinity(t.loaded_rentals, t.customer_versions)


def rentals_with_version_at_start(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cust.rentals_with_version_at_start(t.rental_records, t.customer_versions)


# Raw rentals -----------------------------------------------------------------------------

def rental_measures(spark: SparkSession, root: str) -> DataFrame:
    return facts.rental_measures(_t(spark, root).rental_records)


def rental_key_resolution(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return facts.rental_key_resolution(t.rental_records, _dims(t))


def unresolved_key_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return facts.unresolved_key_counts(t.rental_records, _dims(t))


def load_row_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return facts.load_row_counts(t.rental_records, _dims(t))


def business_rule_check(spark: SparkSession, root: str) -> DataFrame:
    return facts.business_rule_check(_t(spark, root).rental_records)


def rentals_fact_build(spark: SparkSession, root: str) -> DataFrame:
    """Build fact rows for every batch, store them partitioned by batch_date, return the stored table."""
    from starload.session import work_dir
    from starload.sources.tables import read_fact, write_fact
    t = _t(spark, root)
    target = work_dir(spark, "rentals_fact") + "/rentals_fact"
    write_fact(facts.build_rentals_fact(t.rental_records, _dims(t)), target)
    return read_fact(spark, target)


def rental_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine rejected raw rows in a folder partitioned by batch_date and return them."""
    from starload.session import work_dir
    t = _t(spark, root)
    target = work_dir(spark, "quarantine") + "/rental_rejects"
    rejects = facts.rental_rejects(t.rental_records, _dims(t))
    rejects.write.mode("overwrite").partitionBy("batch_date").parquet(target)
    # With a schema, a quarantine without any file reads as empty.
    return spark.read.schema(rejects.schema).parquet(target).select("rental_id", "customer_id", "batch_date", "received_at",
                                                                    "reason", "missing_keys")


# Raw-rental audits ---------------------------------------------------------------------------

def unmatched_cars(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return quality.unmatched_cars(t.rental_records, t.cars)


def unmatched_location_names(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return quality.unmatched_location_names(t.rental_records, t.locations)


def location_name_reconcile(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return quality.location_name_reconcile(t.rental_records, t.locations)


def late_rentals(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_rentals(_t(spark, root).rental_records)


def batch_volume_trend(spark: SparkSession, root: str) -> DataFrame:
    return quality.batch_volume_trend(_t(spark, root).rental_records)


def duplicate_rental_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_rental_ids(_t(spark, root).rental_records)


def amount_corrections(spark: SparkSession, root: str) -> DataFrame:
    return quality.amount_corrections(_t(spark, root).rental_records)


def approx_distinct_customers_per_location(spark: SparkSession, root: str) -> DataFrame:
    return quality.approx_distinct_customers_per_location(_t(spark, root).rental_records)


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return quality.approx_amount_quantiles(_t(spark, root).rental_records)


# Warehouse checks ---------------------------------------------------------------------------

def key_constraint_check(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return quality.key_constraint_check(t.locations, t.cars, t.calendar, t.customer_versions, t.loaded_rentals)


def foreign_key_check(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    dims = {"customer_versions": t.customer_versions, "cars": t.cars, "locations": t.locations,
            "calendar": t.calendar}
    return quality.foreign_key_check(t.loaded_rentals, dims)


def fact_preview(spark: SparkSession, root: str) -> DataFrame:
    return quality.fact_preview(_t(spark, root).loaded_rentals)


# Customer feed and type 2 dimension ---------------------------------------------------------

def customer_feed_parse(spark: SparkSession, root: str) -> DataFrame:
    """Parse every feed line; rejected lines also go, with their status, to a quarantine folder."""
    from starload.session import work_dir
    from starload.sources.customer_feed import STATUS_OK, parse_customer_lines
    t = _t(spark, root)
    target = work_dir(spark, "feed_quarantine")
    (parse_customer_lines(t.customer_feed, keep_line=True).filter(F.col("status") != STATUS_OK)
     .select("batch_date", "line_no", "status", "line")
     .write.mode("overwrite").partitionBy("batch_date").parquet(f"{target}/rejected_lines"))
    return parse_customer_lines(t.customer_feed)


def customer_feed_changes(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return feeds.customer_feed_changes(t.customer_feed, t.customer_versions)


def feed_customers_absent(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return feeds.feed_customers_absent(t.customer_feed, t.customer_versions)


def _first_feed_day(t: Tables):
    return t.customer_feed.agg(F.min("batch_date")).first()[0]


def customer_scd2_merge(spark: SparkSession, root: str) -> DataFrame:
    """Apply the first feed day to the starting dimension and store the result as a new snapshot."""
    from starload.operators.scd2 import scd2_merge_day
    from starload.plans.warehouse import DimensionStore
    from starload.session import work_dir
    t = _t(spark, root)
    day = _first_feed_day(t)
    store = DimensionStore(spark, work_dir(spark, "customer_dim"))
    store.seed(t.customer_versions)
    if day is None:
        return store.read()
    lines = t.customer_feed.filter(F.col("batch_date") == F.lit(day))
    store.write(day, scd2_merge_day(store.read(), feeds.ok_feed(lines)))
    return store.read(day)


def customer_scd2_literal(spark: SparkSession, root: str) -> DataFrame:
    """The original merge on the first feed day: plain comparison, every line inserted."""
    from starload.operators.scd2 import CUSTOMER_COLUMNS
    from starload.plans.daily_load import dimension_timeline
    t = _t(spark, root)
    day = _first_feed_day(t)
    lines = t.customer_feed.filter(F.col("batch_date") == F.lit(day))
    return dimension_timeline(t.customer_versions, lines, literal=True).select(*CUSTOMER_COLUMNS)


def customer_dim_replay(spark: SparkSession, root: str) -> DataFrame:
    """Every feed day applied oldest first to the starting dimension, in one set-based pass."""
    from starload.operators.scd2 import scd2_replay
    t = _t(spark, root)
    return scd2_replay(t.customer_versions, feeds.ok_feed(t.customer_feed))


def customer_current_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Repair several current rows per customer and store the repaired dimension as a new snapshot."""
    from starload.plans.warehouse import DimensionStore
    from starload.session import work_dir
    t = _t(spark, root)
    store = DimensionStore(spark, work_dir(spark, "customer_dim"))
    store.seed(cust.customer_current_dedup(t.customer_versions))
    return store.read()


# Daily load --------------------------------------------------------------------------------

def _load_inputs(t: Tables):
    from starload.plans.daily_load import LoadInputs
    return LoadInputs(rental_records=t.rental_records, customer_feed=t.customer_feed,
                      customer_versions=t.customer_versions, locations=t.locations, cars=t.cars,
                      calendar=t.calendar)


def daily_rental_load(spark: SparkSession, root: str) -> DataFrame:
    """Run every batch day in order into a fresh warehouse and return the fact table."""
    from starload.plans.daily_load import run_daily_load
    from starload.session import work_dir
    t = _t(spark, root)
    return run_daily_load(spark, _load_inputs(t), work_dir(spark, "warehouse")).read()


def daily_rental_load_literal(spark: SparkSession, root: str) -> DataFrame:
    """The original load, flaws included: every feed line a version, fact rows appended."""
    from starload.plans.daily_load import run_daily_load
    from starload.session import work_dir
    t = _t(spark, root)
    return run_daily_load(spark, _load_inputs(t), work_dir(spark, "warehouse"), literal=True).read()


# Warehouse administration and storage ------------------------------------------------------

def star_schema_create(spark: SparkSession, root: str) -> DataFrame:
    """Create the warehouse database and tables under a fresh folder and seed the static dimensions."""
    from starload.plans.dimensions import star_schema_create as create
    from starload.session import work_dir
    t = _t(spark, root)
    return create(spark, "rental_dw", work_dir(spark, "rental_dw") + "/rental_dw.db", t.locations, t.cars,
                  t.calendar)


def static_dimension_load(spark: SparkSession, root: str) -> DataFrame:
    """Label the seed rows, write the loaded ones to the location and car dimensions, return the labels."""
    from starload.plans.dimensions import load_static_dimensions
    from starload.session import work_dir
    t = _t(spark, root)
    return load_static_dimensions(t.locations, t.cars, work_dir(spark, "dimensions"))


def date_dim_build(spark: SparkSession, root: str) -> DataFrame:
    """Extend the calendar to 2025-05-01 .. 2025-12-31."""
    import datetime as dt

    from starload.plans.dimensions import date_dim_build as build
    return build(_t(spark, root).calendar, dt.date(2025, 5, 1), dt.date(2025, 12, 31))


def fact_batch_write(spark: SparkSession, root: str) -> DataFrame:
    """Write every batch of the loaded fact to an empty partitioned table, write them all again, read back."""
    from starload.session import work_dir
    from starload.sources.tables import read_fact, write_fact
    fact = _t(spark, root).loaded_rentals
    target = work_dir(spark, "fact_batch_write") + "/rentals_fact"
    write_fact(fact, target)
    write_fact(fact, target)
    return read_fact(spark, target)


def loaded_fact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Report distinct fact rows with their copies and rewrite only the batches that held copies."""
    from starload.session import work_dir
    from starload.sources.tables import write_fact
    fact = _t(spark, root).loaded_rentals
    target = work_dir(spark, "loaded_fact_dedup") + "/rentals_fact"
    write_fact(fact, target)
    # Row hashes find the days; two different rows with one hash would only rewrite a day needlessly.
    repeated = fact.groupBy("batch_date", F.xxhash64(*fact.columns).alias("row")).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    affected = fact.join(repeated.select("batch_date").distinct(), "batch_date", "left_semi")
    write_fact(quality.loaded_fact_dedup(affected).drop("copies"), target)
    return quality.loaded_fact_dedup(fact)


def daily_batch_scan(spark: SparkSession, root: str) -> DataFrame:
    """Read the first batch day's rentals and feed lines, picked by its explicit yyyymmdd date."""
    import datetime as dt

    from starload.sources.batch import scan_daily_batch
    t = _t(spark, root)
    first = t.rental_records.agg(F.min("batch_date")).first()[0] or dt.date.today()
    return scan_daily_batch(t.rental_records, t.customer_feed, first.strftime("%Y%m%d"), dt.date.today())


def data_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """All data-quality figures in one table, stored in a dated audit folder and read back."""
    import datetime as dt

    from starload.plans.audit import data_quality_summary as summary
    from starload.plans.audit import write_audit
    from starload.session import work_dir
    t = _t(spark, root)
    path = write_audit(summary(t.rental_records, _dims(t), t.customer_feed, t.loaded_rentals),
                       work_dir(spark, "audit"), dt.date.today())
    return spark.read.parquet(path).select("check", "subject", "value")


def rental_upsert_latest(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the first half of the batches, then all batches again, into a table keyed by rental id."""
    from starload.plans.upserts import ARRIVALS, STATE, merge_arrivals, present, upsert_latest
    from starload.session import work_dir
    t = _t(spark, root)
    raw = t.rental_records
    days = sorted(r.batch_date for r in raw.select("batch_date").distinct().collect())
    folder = work_dir(spark, "rental_upsert")
    first = raw.filter(F.col("batch_date").isin(days[: len(days) // 2]))
    upsert_latest(spark.createDataFrame([], STATE), first).write.mode("overwrite").parquet(f"{folder}/v1/table")
    merge_arrivals(spark.createDataFrame([], ARRIVALS), first).write.mode("overwrite").parquet(f"{folder}/v1/arrivals")
    table = upsert_latest(spark.read.schema(STATE).parquet(f"{folder}/v1/table"), raw)
    arrivals = merge_arrivals(spark.read.schema(ARRIVALS).parquet(f"{folder}/v1/arrivals"), raw)
    table.write.mode("overwrite").parquet(f"{folder}/v2/table")
    arrivals.write.mode("overwrite").parquet(f"{folder}/v2/arrivals")
    return present(spark.read.schema(STATE).parquet(f"{folder}/v2/table"),
                   spark.read.schema(ARRIVALS).parquet(f"{folder}/v2/arrivals"))


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    from starload.plans.insights import customer_segments as segments
    t = _t(spark, root)
    return segments(t.loaded_rentals, t.customer_versions, t.calendar)


def daily_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    from starload.plans.insights import daily_demand_forecast as forecast
    t = _t(spark, root)
    return forecast(t.loaded_rentals, t.locations, t.calendar)


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return facts.revenue_reconciliation(t.rental_records, _dims(t))


def fact_export(spark: SparkSession, root: str) -> DataFrame:
    """Append the loaded fact to one target per file format and read every target back."""
    from starload.session import work_dir
    from starload.sources.tables import FILE_FORMATS, export_fact
    folder = work_dir(spark, "fact_export")
    return export_fact(spark, _t(spark, root).loaded_rentals, {format: f"{folder}/{format}" for format in FILE_FORMATS})


def rejected_rental_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Load every batch, quarantine the rejected rentals, look them up again at the end and add those found to their batches."""
    from starload.plans.daily_load import batch_days, run_daily_load
    from starload.plans.recovery import Recovery, rejected_rentals
    from starload.plans.warehouse import DimensionStore
    from starload.session import work_dir
    t = _t(spark, root)
    warehouse = work_dir(spark, "warehouse")
    inputs = _load_inputs(t)
    store = run_daily_load(spark, inputs, warehouse)
    recovery = Recovery(spark, warehouse)
    recovery.quarantine.write(rejected_rentals(t.rental_records, t.customer_feed, _dims(t)), batch_days(inputs))
    customers = DimensionStore(spark, f"{warehouse}/customer_dim").read()
    recovery.run(facts.Dimensions(locations=t.locations, cars=t.cars, calendar=t.calendar, customers=customers))
    found = recovery.recovered()
    return store.read().limit(0).withColumn("cause", F.lit("")) if found is None else found


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    from starload.plans.amounts import revenue_restatements as restatements
    return restatements(_t(spark, root).rental_records)


def implausible_amounts(spark: SparkSession, root: str) -> DataFrame:
    from starload.plans.amounts import implausible_amounts as implausible
    return implausible(_t(spark, root).rental_records)


def reporting_fact_table(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily load and merge its fact table with the earlier loads into one table for reports."""
    from starload.plans.reporting import refresh_reporting_table
    from starload.plans.warehouse import FactStore
    from starload.session import work_dir
    table = FactStore(spark, work_dir(spark, "reporting"))
    refresh_reporting_table(table, _t(spark, root).loaded_rentals, daily_rental_load(spark, root))
    return table.read()


def report_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Standard reports kept current: a backlog of batches at once, the last three one by one, and the first once more."""
    from starload.plans.report_store import ReportStore
    from starload.session import work_dir
    t = _t(spark, root)
    fact = t.loaded_rentals
    days = sorted(r.batch_date for r in fact.select("batch_date").distinct().collect())
    store = ReportStore(spark, work_dir(spark, "reports"))
    for arrived in [days[:-3], *([day] for day in days[-3:]), days[:1]]:
        store.refresh(fact, arrived, _dims(t))
    return store.read()


def earned_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    from starload.plans.earned import earned_revenue_by_month as earned
    t = _t(spark, root)
    return earned(t.loaded_rentals, t.calendar)


def warehouse_repair(spark: SparkSession, root: str) -> DataFrame:
    """Fill a warehouse with the original load, repair it and return its fact table."""
    from starload.plans.daily_load import run_daily_load
    from starload.plans.repair import Repair
    from starload.session import work_dir
    warehouse = work_dir(spark, "warehouse")
    facts_ = run_daily_load(spark, _load_inputs(_t(spark, root)), warehouse, literal=True)
    Repair(spark, warehouse).run()
    return facts_.read()
