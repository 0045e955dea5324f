"""Targeting and planning views: customer segments and a short-term demand forecast.

Both are built from distributed aggregates only. Segment score cut points come from
``percentile_approx`` (one small row of thresholds), never from ranking all customers in one
task; the forecast works on per-location daily counts, whose size is locations x days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions import cents

SEGMENT_QUANTILES = [0.2, 0.4, 0.6, 0.8]


def _score(col: str, cuts: list[float], higher_is_better: bool = True):
    """1..5 by quintile cut points; 5 is best."""
    value = F.col(col)
    score = F.lit(1)
    for c in cuts:
        score = score + F.when(value > F.lit(c), 1).otherwise(0)
    return score if higher_is_better else (F.lit(6) - score)


def customer_segments(fact: DataFrame, customers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Recency, frequency and revenue per customer id, scored 1-5 by quintiles and named as segments.

    Recency is days from the customer's last rental start to the latest start in the fact.
    Scores use approximate quintiles of all customers (a single aggregate), so no global sort.
    """
    rows = (fact.join(customers.select("customer_key", "customer_id"), "customer_key")
            .join(calendar.select(F.col("date_key").alias("start_date_key"), F.col("date").alias("start")),
                  "start_date_key"))
    per = rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"), F.max("start").alias("last_start"),
        F.sum(cents(F.col("total_rental_amount"))).cast("double").alias("revenue"))
    latest = per.agg(F.max("last_start")).first()[0]
    per = per.withColumn("recency_days", F.datediff(F.lit(latest), F.col("last_start")))
    cuts = per.agg(*[F.percentile_approx(c, SEGMENT_QUANTILES, 10000).alias(c)
                     for c in ("recency_days", "rentals", "revenue")]).first()
    # Without customers there are no cut points, and no rows to score.
    scored = per.select(
        "customer_id", "rentals", "last_start", "recency_days", "revenue",
        _score("recency_days", list(cuts["recency_days"] or []), higher_is_better=False).alias("r_score"),
        _score("rentals", list(cuts["rentals"] or [])).alias("f_score"),
        _score("revenue", list(cuts["revenue"] or [])).alias("m_score"))
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = (F.when((r >= 4) & (f >= 4) & (m >= 4), "champions")
               .when((r >= 3) & (f >= 3), "loyal")
               .when((r >= 4) & (f <= 2), "new_or_occasional")
               .when((r <= 2) & (m >= 4), "at_risk_high_value")
               .when((r <= 2) & (f >= 2), "at_risk")
               .otherwise("hibernating"))
    return scored.withColumn("segment", segment)


def daily_demand_forecast(fact: DataFrame, locations: DataFrame, calendar: DataFrame, horizon: int = 14,
                          weeks: int = 8) -> DataFrame:
    """Rentals per pickup location for the ``horizon`` days after the history ends.

    Each forecast day gets the mean count of the same weekday over the last ``weeks`` weeks of
    history (days without rentals count as zero), a seasonal-naive model that needs no
    fitting and handles the weekly pattern of rental demand.
    """
    daily = (fact.join(locations.select(F.col("location_key").alias("pickup_location_key")), "pickup_location_key",
                       "left_semi")
             .join(calendar.select(F.col("date_key").alias("start_date_key"), F.col("date").alias("date")),
                   "start_date_key")
             .groupBy("pickup_location_key", "date").agg(F.count(F.lit(1)).alias("n")))
    end = daily.agg(F.max("date")).first()[0]
    keys = locations.select(F.col("location_key").alias("pickup_location_key")).distinct()
    if end is None:
        return keys.select("pickup_location_key", F.lit(None).cast("date").alias("forecast_date"),
                           F.lit(None).cast("double").alias("forecast_rentals")).limit(0)
    start = end - dt.timedelta(days=7 * weeks - 1)
    grid = keys.select("pickup_location_key", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
    history = (grid.join(daily, ["pickup_location_key", "date"], "left")
               .select("pickup_location_key", F.dayofweek("date").alias("dow"),
                       F.coalesce(F.col("n"), F.lit(0)).alias("n")))
    profile = history.groupBy("pickup_location_key", "dow").agg(F.avg("n").alias("forecast_rentals"))
    ahead = keys.select("pickup_location_key",
                        F.explode(F.sequence(F.lit(end + dt.timedelta(days=1)),
                                             F.lit(end + dt.timedelta(days=horizon)))).alias("forecast_date"))
    return (ahead.withColumn("dow", F.dayofweek("forecast_date"))
            .join(profile, ["pickup_location_key", "dow"], "left")
            .select("pickup_location_key", "forecast_date",
                    F.coalesce(F.col("forecast_rentals"), F.lit(0.0)).alias("forecast_rentals")))
