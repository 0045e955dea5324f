"""Each report and analytic job equals its DuckDB statement over the same tables."""

import pytest

from starload import jobs
from starload.plans import customers as cust
from starload.plans import reports
from tests.oracle import assert_same, data_root, duckdb_rows

CASES = {
    "revenue_by_pickup_location": (jobs.revenue_by_pickup_location, reports.REVENUE_BY_PICKUP_LOCATION_SQL),
    "customer_rental_patterns": (jobs.customer_rental_patterns, reports.CUSTOMER_RENTAL_PATTERNS_SQL),
    "customer_rental_patterns_all_versions": (jobs.customer_rental_patterns_all_versions,
                                              reports.CUSTOMER_RENTAL_PATTERNS_ALL_VERSIONS_SQL),
    "revenue_by_car": (jobs.revenue_by_car, reports.REVENUE_BY_CAR_SQL),
    "revenue_by_period": (jobs.revenue_by_period, reports.REVENUE_BY_PERIOD_SQL),
    "duration_distribution": (jobs.duration_distribution, reports.DURATION_DISTRIBUTION_SQL),
    "pickup_dropoff_flows": (jobs.pickup_dropoff_flows, reports.PICKUP_DROPOFF_FLOWS_SQL),
    "average_daily_amount_by_month": (jobs.average_daily_amount_by_month, reports.AVERAGE_DAILY_AMOUNT_BY_MONTH_SQL),
    "long_rental_trend": (jobs.long_rental_trend, reports.LONG_RENTAL_TREND_SQL),
    "revenue_rollup_location_month": (jobs.revenue_rollup_location_month, reports.REVENUE_ROLLUP_LOCATION_MONTH_SQL),
    "running_daily_revenue": (jobs.running_daily_revenue, reports.RUNNING_DAILY_REVENUE_SQL),
    "location_net_flow": (jobs.location_net_flow, reports.LOCATION_NET_FLOW_SQL),
    "fleet_utilization": (jobs.fleet_utilization, reports.FLEET_UTILIZATION_SQL),
    "revenue_by_car_age": (jobs.revenue_by_car_age, reports.REVENUE_BY_CAR_AGE_SQL),
    "top_cars_per_location": (jobs.top_cars_per_location, reports.TOP_CARS_PER_LOCATION_SQL),
    "top_customers_by_revenue": (jobs.top_customers_by_revenue, reports.TOP_CUSTOMERS_BY_REVENUE_SQL),
    "one_way_share": (jobs.one_way_share, reports.ONE_WAY_SHARE_SQL),
    "current_customers": (jobs.current_customers, cust.CURRENT_CUSTOMERS_SQL),
    "customer_dim_as_of": (jobs.customer_dim_as_of, cust.CUSTOMER_DIM_AS_OF_SQL),
    "customer_version_counts": (jobs.customer_version_counts, cust.CUSTOMER_VERSION_COUNTS_SQL),
    "scd2_integrity_audit": (jobs.scd2_integrity_audit, cust.SCD2_INTEGRITY_AUDIT_SQL),
    "customers_without_rentals": (jobs.customers_without_rentals, cust.CUSTOMERS_WITHOUT_RENTALS_SQL),
    "rental_gap_days": (jobs.rental_gap_days, cust.RENTAL_GAP_DAYS_SQL),
    "monthly_active_customers": (jobs.monthly_active_customers, cust.MONTHLY_ACTIVE_CUSTOMERS_SQL),
    "new_vs_returning_customers": (jobs.new_vs_returning_customers, cust.NEW_VS_RETURNING_CUSTOMERS_SQL),
    "customer_location_affinity": (jobs.customer_location_affinity, cust.CUSTOMER_LOCATION_AFFINITY_SQL),
    "rentals_with_version_at_start": (jobs.rentals_with_version_at_start, cust.RENTALS_WITH_VERSION_AT_START_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, scale):
    job, sql = CASES[name]
    root = data_root(scale)
    got = job(spark, root)
    cols, expected = duckdb_rows(sql, root)
    assert got.columns == cols, (got.columns, cols)
    assert_same([tuple(r) for r in got.collect()], expected)
