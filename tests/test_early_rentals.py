"""Rentals that wait for the feed naming their customer. All rentals and customers are made up."""

import datetime as dt

import pytest

from starload.plans.facts import Dimensions
from starload.schemas import CUSTOMER_DIM, CUSTOMER_FEED_LINE, RENTAL_RECORD
from starload.session import work_dir
from starload.streaming.early_rentals import EarlyRentals, start_early_rentals


def _day(n):
    return dt.date(2025, 7, 1) + dt.timedelta(days=n)


def _rental(rental_id, customer, n, make="Ford", amount=10.0):
    return (rental_id, customer, (make, "Ka", 2020), ("2025-07-01", "2025-07-03"), ("A", "A"), amount, 1, _day(n), dt.datetime(2025, 7, 1))


RENTALS = [_rental("known", "old", 0), _rental("same day", "new", 2), _rental("waits", "late", 1), _rental("waits", "late", 1),
           _rental("last chance", "late", 0), _rental("too late", "later", 0), _rental("never", "nobody", 1), _rental("still", "nobody", 9),
           _rental("no car", "late", 1, make="?"), _rental("no amount", "late", 1, amount=None), _rental("after change", "old", 6)]
FEED = [(2, "new,N,,"), (5, "late,L,,"), (6, "later,R,,"), (6, "old,Changed,,"), (9, "old,Again,,")]
# rental: days until it is loaded and the customer's name then
EXPECTED = [("after change", 0, "Changed"), ("known", 0, "Old"), ("last chance", 5, "L"), ("same day", 0, "N"), ("waits", 4, "L"), ("waits", 4, "L")]


@pytest.fixture()
def warehouse(spark):
    customers = spark.createDataFrame([(1, "old", "Old", None, None, dt.datetime(2025, 1, 1), None, True)], CUSTOMER_DIM)
    dims = Dimensions(locations=spark.createDataFrame([(1, "A")], "location_key long, location_name string"),
                      cars=spark.createDataFrame([(1, "Ford", "Ka", 2020)], "car_key long, make string, model string, year long"),
                      calendar=spark.createDataFrame([(1, _day(0)), (3, _day(2))], "date_key int, date date"), customers=customers)
    return EarlyRentals(spark, work_dir(spark, "test_early"), dims, patience=5)


def _rows(spark, first, last):
    rentals = spark.createDataFrame([r for r in RENTALS if _day(first) <= r[7] <= _day(last)], RENTAL_RECORD)
    feed = spark.createDataFrame([(_day(n), i, line) for i, (n, line) in enumerate(FEED) if first <= n <= last], CUSTOMER_FEED_LINE)
    return rentals, feed


def _check(warehouse):
    names = {r.customer_key: r.name for r in warehouse.customers.read().collect()}
    got = sorted((r.rental_id, (r.loaded_on - r.batch_date).days, names[r.customer_key]) for r in warehouse.facts().collect())
    assert got == EXPECTED
    assert {(r.rental_id, r.state) for r in warehouse.rejected().collect()} == {
        ("too late", "wait_ended"), ("never", "wait_ended"), ("no car", "missing_key"), ("no amount", "incomplete")}
    assert [r.rental_id for r in warehouse.waiting().collect()] == ["still"]


@pytest.mark.parametrize("cuts", [[(0, 9)], [(0, 1), (2, 5), (6, 9)]])
def test_result_does_not_depend_on_how_files_land(spark, warehouse, cuts):
    landing = {source: f"{warehouse.root}/landing/{source}" for source in ("rentals", "feed")}
    for first, last in cuts:
        for source, rows in zip(("rentals", "feed"), _rows(spark, first, last)):
            rows.coalesce(1).write.mode("append").parquet(landing[source])
        start_early_rentals(spark, landing, warehouse, f"{warehouse.root}/checkpoint").awaitTermination()
    warehouse.settle(_day(9))
    _check(warehouse)


def test_nothing_arrived(spark, warehouse):
    warehouse.settle(_day(9))
    assert warehouse.facts().count() == 0 and warehouse.waiting() is None and warehouse.rejected() is None
