"""Physical plans: no cartesian products or Python in the hot paths; filters and columns reach the scans."""

import contextlib
import io

import pytest

from starload import jobs
from starload.sources.tables import Tables
from tests.oracle import data_root
from tests.shuffles import shuffles

JVM_ONLY = [
    "rentals_fact_build", "rental_key_resolution", "load_row_counts", "unresolved_key_counts", "rental_rejects",
    "business_rule_check", "rental_measures", "revenue_by_pickup_location", "customer_rental_patterns",
    "customer_rental_patterns_all_versions", "revenue_by_period", "revenue_rollup_location_month",
    "running_daily_revenue", "location_net_flow", "fleet_utilization", "top_cars_per_location",
    "top_customers_by_revenue", "one_way_share", "rental_gap_days", "monthly_active_customers",
    "new_vs_returning_customers", "customer_location_affinity", "rentals_with_version_at_start",
    "customer_dim_replay", "customer_feed_changes", "duplicate_rental_ids", "amount_corrections",
    "batch_volume_trend", "late_rentals", "key_constraint_check", "foreign_key_check", "unmatched_cars",
    "revenue_reconciliation",
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_cartesian_product_or_python(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_root("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "FlatMapGroupsInPandas", "MapInPandas"):
        assert bad not in plan, f"{name}: {bad}"


def test_name_folding_runs_on_distinct_names_only(spark):
    plan = plan_of(jobs.location_name_reconcile(spark, data_root("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # The fold runs after the per-name aggregation, not per rental row.
    assert plan.index("ArrowEvalPython") < plan.rindex("HashAggregate")


def test_report_reads_only_needed_columns(spark):
    plan = plan_of(jobs.revenue_by_pickup_location(spark, data_root("sf0.001")))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line and "total_rental_amount" in line][0]
    assert "customer_key" not in scan and "rental_id" not in scan


def test_batch_scan_pushes_the_day_filter(spark):
    plan = plan_of(jobs.daily_batch_scan(spark, data_root("sf0.001")))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and all("batch_date" in line for line in pushed)


def test_rentals_travel_to_the_customers_without_names(spark):
    from starload.plans.facts import Dimensions, build_rentals_fact
    root = data_root("sf0.001")
    dims = {name: spark.read.parquet(f"{root}/{table}.parquet") for name, table in
            {"locations": "locations", "cars": "cars", "calendar": "calendar", "customers": "customer_versions"}.items()}
    rows = build_rentals_fact(spark.read.parquet(f"{root}/rental_records.parquet"), Dimensions(**dims))
    joins = [line for line in rows._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]
    # The outermost join runs last, when names have become keys.
    assert len(joins) == 6 and "customer_id" in joins[0]


def test_rentals_travel_to_their_batch_without_date_keys(spark):
    from starload.plans.facts import Dimensions, build_rentals_fact
    t = Tables(spark, data_root("sf0.001"))
    dims = Dimensions(t.locations, t.cars, t.calendar, t.customer_versions)
    sent = [columns for _, columns in shuffles(build_rentals_fact(t.rental_records, dims, by_batch=True)) if "rental_id" in columns]
    assert sent and not any("date_key" in columns for columns in sent)


def test_medians_are_sent_to_the_rentals(spark):
    # A few cars have all the rentals, so shuffling rentals by car would leave large groups to single tasks.
    plan = plan_of(jobs.implausible_amounts(spark, data_root("sf0.001")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_only_repeated_ids_have_their_rows_compared(spark):
    plan = jobs.duplicate_rental_ids(spark, data_root("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan.split("Join LeftSemi")[0] and "Aggregate" not in plan.split("Join LeftSemi")[1]
