"""Rejected rentals get into their batch once their keys are found, and only once."""

from collections import Counter

import pytest
from starload.plans.facts import Dimensions
from starload.plans.recovery import rejected_rentals
from starload.sources.tables import Tables
from tests.oracle import data_root
from tests.shuffles import shuffles


def smallest(pairs):
    out = {}
    for value, key in pairs:
        out[value] = min(key, out.get(value, key))
    return out


def keyed(rows):
    return Counter((r.rental_id, r.customer_key, r.car_key, r.pickup_location_key, r.dropoff_location_key, r.start_date_key, r.end_date_key,
                    r.batch_date, r.cause) for r in rows)


def test_only_doubtful_rentals_are_shuffled(spark):
    t = Tables(spark, data_root("sf0.001"))
    rejects = rejected_rentals(t.rental_records, t.customer_feed, Dimensions(t.locations, t.cars, t.calendar, t.customer_versions))
    assert sum(rows for rows, _ in shuffles(rejects)) < t.rental_records.count() / 2
