"""Hand-written edge cases for validation, date parsing, measures and exact lookups."""

import datetime as dt

from pyspark.sql import functions as F

from starload.plans import facts
from starload.schemas import RENTAL_RECORD

DAY = dt.date(2025, 7, 1)
AT = dt.datetime(2025, 7, 1, 9, 0)


def _row(rid, start="2025-07-01", end="2025-07-03", amount=10.0, qty=1, make="M", customer="C1",
         pickup="P", drop="P", car=True):
    return (rid, customer, (make, "X", 2020) if car else None, (start, end), (pickup, drop), amount, qty, DAY, AT)


def _dims(spark):
    loc = spark.createDataFrame([(1, "L1", "P"), (2, "L2", "Saint Orla's")], "location_key bigint, location_id string, location_name string")
    cars = spark.createDataFrame([(1, "c1", "M", "X", 2020)], "car_key bigint, car_id string, make string, model string, year bigint")
    cal = spark.createDataFrame([(20250701 + i, dt.date(2025, 7, 1 + i), 2025, 7, 1 + i, 3) for i in range(20)],
                                "date_key int, date date, year int, month int, day int, quarter int")
    cust = spark.createDataFrame([(1, "C1", "n", "e", None, dt.datetime(2024, 1, 1), None, True)],
                                 "customer_key bigint, customer_id string, name string, email string, phone string, "
                                 "effective_date timestamp_ntz, end_date timestamp_ntz, is_current boolean")
    return facts.Dimensions(locations=loc, cars=cars, calendar=cal, customers=cust)


def test_measures_at_boundaries(spark):
    # Made-up rentals: durations -1, 0, 7, 8 with total 56, and 1.005 over one day.
    rows = [_row("a", "2025-07-09", "2025-07-08", 56.0), _row("b", "2025-07-08", "2025-07-08", 56.0),
            _row("c", "2025-07-01", "2025-07-08", 56.0), _row("d", "2025-07-01", "2025-07-09", 56.0),
            _row("e", "2025-07-01", "2025-07-02", 1.005)]
    raw = spark.createDataFrame(rows, RENTAL_RECORD)
    got = {r.rental_id: (r.rental_duration_days, r.average_daily_rental_amount, r.is_long_rental)
           for r in facts.rental_measures(raw).collect()}
    assert got == {"a": (-1, 0.0, False), "b": (0, 0.0, False), "c": (7, 8.0, False), "d": (8, 7.0, True),
                   "e": (1, 1.01, False)}


def test_bad_dates_and_incomplete_rows(spark):
    # Made-up rentals with junk dates and missing mandatory fields.
    rows = [_row("j1", "junk"), _row("j2", "2025-02-30"), _row("j3", "2025-7-5"), _row("j4", " 2025-07-01"),
            _row("j5", "2025-07-01T10:00:00"), _row("i1", make=None), _row("i2", car=False), _row("i3", qty=None),
            _row("", amount=-5.0), _row("ok")]
    raw = spark.createDataFrame(rows, RENTAL_RECORD)
    measures = {r.rental_id: r.start_date for r in facts.rental_measures(raw).collect()}
    assert set(measures) == {"j1", "j2", "j3", "j4", "j5", "", "ok"}
    assert all(measures[k] is None for k in ["j1", "j2", "j3", "j4", "j5"])
    built = {r.rental_id for r in facts.build_rentals_fact(raw, _dims(spark)).collect()}
    assert built == {"", "ok"}
    reasons = {r.rental_id: (r.reason, r.missing_keys) for r in facts.rental_rejects(raw, _dims(spark)).collect()}
    assert reasons["i1"] == ("incomplete", 0) and reasons["j1"] == ("missing_start_date", 1)
    rules = facts.business_rule_check(raw).first()
    assert rules.nonpositive_amount == 1 and rules.empty_rental_id == 1 and rules.bad_start_date == 5


def test_lookups_are_exact_and_counted_per_key(spark):
    # Made-up rentals whose names differ by case, apostrophe or a date past the calendar.
    rows = [_row("x1", pickup="p"), _row("x2", pickup="Saint Orlas"), _row("x3", end="2052-08-14"),
            _row("x4", customer="C9", pickup="p")]
    raw = spark.createDataFrame(rows, RENTAL_RECORD)
    dims = _dims(spark)
    assert facts.build_rentals_fact(raw, dims).count() == 0
    counts = facts.unresolved_key_counts(raw, dims).first()
    assert (counts.missing_customer, counts.missing_pickup, counts.missing_end_date) == (1, 3, 1)
    loads = facts.load_row_counts(raw, dims).first()
    assert (loads.rows_read, loads.rows_complete, loads.rows_resolved, loads.rows_loaded) == (4, 4, 0, 0)


def test_duplicate_dimension_rows_multiply(spark):
    dims = _dims(spark)
    dup = facts.Dimensions(locations=dims.locations.unionByName(
        spark.createDataFrame([(3, "L3", "P")], dims.locations.schema)), cars=dims.cars, calendar=dims.calendar,
        customers=dims.customers)
    raw = spark.createDataFrame([_row("m")], RENTAL_RECORD)
    assert facts.build_rentals_fact(raw, dup).count() == 4
    assert facts.load_row_counts(raw, dup).first().rows_loaded == 4
    assert facts.rental_key_resolution(raw, dup).filter(F.col("rental_id") == "m").count() == 4
