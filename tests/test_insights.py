"""Customer segments and the demand forecast, checked against their definitions by brute force."""

import collections
import datetime as dt

from starload import jobs
from tests.oracle import data_root


def _facts_with_ids(spark, root):
    fact = spark.read.parquet(f"{root}/loaded_rentals.parquet").collect()
    ids = {r.customer_key: r.customer_id for r in spark.read.parquet(f"{root}/customer_versions.parquet").collect()}
    cal = {r.date_key: r.date for r in spark.read.parquet(f"{root}/calendar.parquet").collect()}
    return fact, ids, cal


def test_segments_cover_each_customer_once(spark):
    root = data_root("sf0.01")
    fact, ids, cal = _facts_with_ids(spark, root)
    rentals, last = collections.Counter(), {}
    for r in fact:
        if r.customer_key in ids and r.start_date_key in cal:
            cid = ids[r.customer_key]
            rentals[cid] += 1
            last[cid] = max(last.get(cid, dt.date.min), cal[r.start_date_key])
    got = jobs.customer_segments(spark, root).collect()
    assert {r.customer_id for r in got} == set(rentals)
    latest = max(last.values())
    for r in got:
        assert r.rentals == rentals[r.customer_id]
        assert r.recency_days == (latest - last[r.customer_id]).days
        assert all(1 <= s <= 5 for s in (r.r_score, r.f_score, r.m_score))
        assert r.segment in {"champions", "loyal", "new_or_occasional", "at_risk_high_value", "at_risk", "hibernating"}


def test_forecast_is_the_same_weekday_mean(spark):
    root = data_root("sf0.01")
    fact, _, cal = _facts_with_ids(spark, root)
    keys = {r.location_key for r in spark.read.parquet(f"{root}/locations.parquet").collect()}
    daily = collections.Counter()
    for r in fact:
        if r.pickup_location_key in keys and r.start_date_key in cal:
            daily[(r.pickup_location_key, cal[r.start_date_key])] += 1
    end = max(d for _, d in daily)
    history = [end - dt.timedelta(days=i) for i in range(56)]
    got = jobs.daily_demand_forecast(spark, root).collect()
    assert len(got) == 14 * len(keys)
    for r in got:
        assert end < r.forecast_date <= end + dt.timedelta(days=14)
        same = [daily[(r.pickup_location_key, d)] for d in history if d.weekday() == r.forecast_date.weekday()]
        assert abs(r.forecast_rentals - sum(same) / len(same)) < 1e-9
