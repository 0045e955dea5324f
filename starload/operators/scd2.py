"""Type 2 slowly changing customer dimension without MERGE.

Parquet tables cannot be updated in place, so every operation here maps a complete
dimension to the next complete dimension. Closed versions never change and pass straight
through; only current rows meet the feed, so the shuffle is proportional to current
customers and the day's feed, not to history.

Change test: a feed value is compared with the customer's current rows on name, email and
phone; NULL equals only NULL. A customer with no current row is *new*; one whose value
differs from some current row is *changed* (all its current rows are closed); otherwise it
is *unchanged* and nothing happens. New and changed customers get one new current version
each, effective at ``as_of`` (midnight starting the batch day), and new keys numbered after
the largest existing key in customer id order.

:func:`scd2_replay` applies any number of feed days at once with the same result as
applying them one day at a time: after any feed day a customer's current value equals that
day's feed value, so each day's classification only needs the previous feed day's value
(a window per customer), and the key of an inserted row is the largest starting key plus its
rank in (day, customer id) order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.operators.keys import assign_surrogate_keys, max_key
from starload.schemas import CUSTOMER_COLUMNS, TRACKED_CUSTOMER_ATTRIBUTES

ATTRS = TRACKED_CUSTOMER_ATTRIBUTES
# What :func:`snapshot_on` needs of a timeline.
TIMELINE_COLUMNS = ["customer_key", "customer_id", *ATTRS, "effective_date", "_from", "_closed", "_orig_end", "_orig_current"]
NEW, CHANGED, UNCHANGED = "new", "changed", "unchanged"


def as_of_midnight(day: Column) -> Column:
    """Midnight starting the batch day: the single instant a day's changes take effect."""
    return day.cast("timestamp_ntz")


def scd2_current(dim: DataFrame) -> DataFrame:
    """Current versions only."""
    return dim.filter(F.col("is_current"))


def dedup_feed(feed: DataFrame) -> DataFrame:
    """One row per (batch_date, customer_id): the smallest (name, email, phone), NULL first.

    A grouped min of a struct: Spark orders struct fields left to right with NULL lowest and
    strings in binary order, and the aggregation combines partially before the shuffle.
    """
    smallest = F.min(F.struct(*[F.col(a) for a in ATTRS])).alias("_v")
    return (feed.filter(F.col("customer_id").isNotNull())
            .groupBy("batch_date", "customer_id").agg(smallest)
            .select("batch_date", "customer_id", *[F.col(f"_v.{a}").alias(a) for a in ATTRS]))


def _differs(a: str, b: str) -> Column:
    return ~F.col(a).eqNullSafe(F.col(b))


def _compare_with_current(feed: DataFrame, dim: DataFrame) -> DataFrame:
    """Feed rows (one per day and id) with ``_has`` (a current row exists) and per-attribute change flags."""
    cur = scd2_current(dim).select("customer_id", F.lit(True).alias("_has"),
                                   *[F.col(a).alias(f"_c_{a}") for a in ATTRS])
    flags = [F.max(F.coalesce(F.col("_has") & _differs(a, f"_c_{a}"), F.lit(False))).alias(f"{a}_changed")
             for a in ATTRS]
    # Grouping by the attributes too keeps one row per (day, id): the feed is deduplicated.
    return (feed.join(cur, "customer_id", "left")
            .groupBy("batch_date", "customer_id", *ATTRS)
            .agg(F.max(F.col("_has")).alias("_has"), *flags))


def _label(has: Column, any_change: Column) -> Column:
    return F.when(has.isNull(), F.lit(NEW)).when(any_change, F.lit(CHANGED)).otherwise(F.lit(UNCHANGED))


def classify_against_current(feed: DataFrame, dim: DataFrame) -> DataFrame:
    """Label deduplicated feed rows new, changed or unchanged against the dimension's current rows.

    Output: ``batch_date, customer_id, change, name_changed, email_changed, phone_changed``.
    Every feed day is compared with the same current rows (no replay).
    """
    per = _compare_with_current(feed, dim)
    any_change = F.col("name_changed") | F.col("email_changed") | F.col("phone_changed")
    return per.select("batch_date", "customer_id", _label(F.col("_has"), any_change).alias("change"),
                      *[F.col(f"{a}_changed") for a in ATTRS])


def _classify_replay(feed: DataFrame, dim: DataFrame) -> DataFrame:
    """Label every (day, customer) of a multi-day feed as the day-by-day merge would.

    A customer's first feed day is compared with the dimension's current rows; every later
    day with the previous feed day's value, which is the current value by then.
    """
    per = _compare_with_current(feed, dim)
    vs_dim = _label(F.col("_has"), F.col("name_changed") | F.col("email_changed") | F.col("phone_changed"))
    w = Window.partitionBy("customer_id").orderBy("batch_date")
    ordered = per.select("batch_date", "customer_id", *ATTRS, vs_dim.alias("_vs_dim"),
                         F.lag("batch_date").over(w).alias("_prev_day"),
                         *[F.lag(a).over(w).alias(f"_p_{a}") for a in ATTRS])
    differs_prev = _differs("name", "_p_name") | _differs("email", "_p_email") | _differs("phone", "_p_phone")
    change = (F.when(F.col("_prev_day").isNull(), F.col("_vs_dim"))
              .when(differs_prev, F.lit(CHANGED)).otherwise(F.lit(UNCHANGED)))
    return ordered.select("batch_date", "customer_id", *ATTRS, change.alias("change"))


def scd2_replay_timeline(dim: DataFrame, feed: DataFrame) -> DataFrame:
    """Replay a multi-day feed and keep, per row, when it appeared and when the replay closed it.

    Output: the final dimension's columns plus ``_from`` (batch day a replay-inserted row
    appeared; NULL for rows of ``dim``), ``_closed`` (instant the replay closed the row; NULL
    if it did not), ``_orig_end`` and ``_orig_current`` (a ``dim`` row's stored values before
    the replay). :func:`snapshot_on` turns this into the dimension as it stood after any day.
    """
    start = max_key(dim, "customer_key")
    labelled = _classify_replay(feed, dim)
    inserts = labelled.filter(F.col("change").isin(NEW, CHANGED)).withColumn(
        "_as_of", as_of_midnight(F.col("batch_date")))
    w = Window.partitionBy("customer_id").orderBy("batch_date")
    versions = inserts.withColumn("_next", F.lead("_as_of").over(w))
    keyed = assign_surrogate_keys(versions, ["batch_date", "customer_id"], "customer_key", start)
    new_rows = keyed.select(
        "customer_key", "customer_id", *ATTRS,
        F.col("_as_of").alias("effective_date"),
        F.col("_next").alias("end_date"),
        F.col("_next").isNull().alias("is_current"),
        F.col("batch_date").alias("_from"), F.col("_next").alias("_closed"),
        F.lit(None).cast("timestamp_ntz").alias("_orig_end"), F.lit(None).cast("boolean").alias("_orig_current"))
    # From the keyed rows, which are checkpointed, so the feed is not classified a second time.
    first_change = keyed.groupBy("customer_id").agg(F.min("_as_of").alias("_closed_at"))
    old_rows = _close_current(dim, first_change, keep_origin=True)
    return old_rows.unionByName(new_rows)


def scd2_replay(dim: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply every day of a deduplicated feed, oldest first, to ``dim``; return the final dimension.

    ``feed`` has ``batch_date, customer_id, name, email, phone`` with one row per day and id
    (see :func:`dedup_feed`). Equal to calling :func:`scd2_merge_day` once per day in order.
    """
    return scd2_replay_timeline(dim, feed).select(*CUSTOMER_COLUMNS)


def as_timeline(dim: DataFrame) -> DataFrame:
    """A dimension as a timeline in which nothing changes (see :func:`snapshot_on`)."""
    return dim.withColumns({"_from": F.lit(None).cast("date"), "_closed": F.lit(None).cast("timestamp_ntz"),
                            "_orig_end": F.col("end_date"), "_orig_current": F.col("is_current")}).select(*TIMELINE_COLUMNS)


def snapshot_on(timeline: DataFrame, day: Column) -> DataFrame:
    """The dimension as it stood after the merge of ``day``, from a replay timeline.

    ``day`` may be a column of the timeline's rows (for example an exploded day), so several
    days' snapshots come out of one pass.
    """
    as_of = as_of_midnight(day)
    closed = F.col("_closed").isNotNull() & (F.col("_closed") <= as_of)
    inserted = F.col("_from").isNotNull()
    end = (F.when(closed, F.col("_closed"))
           .when(inserted, F.lit(None).cast("timestamp_ntz"))
           .otherwise(F.col("_orig_end")))
    current = F.when(closed, F.lit(False)).when(inserted, F.lit(True)).otherwise(F.col("_orig_current"))
    return timeline.filter(F.col("_from").isNull() | (F.col("_from") <= day)).select(
        "customer_key", "customer_id", *ATTRS, "effective_date", end.alias("end_date"), current.alias("is_current"),
        *[c for c in timeline.columns if c not in CUSTOMER_COLUMNS and not c.startswith("_")])


def _close_current(dim: DataFrame, closing: DataFrame, keep_origin: bool = False) -> DataFrame:
    """Close current rows of customers in ``closing`` (``customer_id, _closed_at``); keep the rest.

    Only current rows meet ``closing``; closed history passes through without a shuffle.
    With ``keep_origin`` the timeline columns of :func:`scd2_replay_timeline` are added.
    """
    history = dim.filter(~F.col("is_current") | F.col("is_current").isNull())
    current = scd2_current(dim).join(closing, "customer_id", "left")
    closed = F.col("_closed_at").isNotNull()
    updated = current.select(
        "customer_key", "customer_id", *ATTRS, "effective_date",
        F.when(closed, F.col("_closed_at")).otherwise(F.col("end_date")).alias("end_date"),
        F.when(closed, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
        F.col("_closed_at").alias("_closed"), F.col("end_date").alias("_orig_end"),
        F.col("is_current").alias("_orig_current"))
    kept = history.select(*CUSTOMER_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("_closed"),
                          F.col("end_date").alias("_orig_end"), F.col("is_current").alias("_orig_current"))
    out = kept.unionByName(updated)
    if keep_origin:
        return out.withColumn("_from", F.lit(None).cast("date"))
    return out.select(*CUSTOMER_COLUMNS)


def scd2_merge_day(dim: DataFrame, feed_day: DataFrame) -> DataFrame:
    """Apply one day's deduplicated feed: close changed versions, insert new and changed customers."""
    return scd2_replay(dim, feed_day)


def versions_valid_at(dim: DataFrame, moment: Column) -> DataFrame:
    """Versions valid at ``moment``: effective_date <= moment < end_date (open end = still valid)."""
    return dim.filter((F.col("effective_date") <= moment)
                      & (F.col("end_date").isNull() | (moment < F.col("end_date"))))


def scd2_literal_timeline(dim: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """The original merge replayed over many days at once, as a timeline (see :func:`snapshot_on`).

    ``feed_rows``: ``batch_date, customer_id, line_no, name, email, phone``, every usable line,
    repeats kept. Each line becomes a current version on its day, keyed after the largest key
    in (day, customer_id NULL first, line_no) order. A current row closes on the first later
    feed day of its customer carrying, for some attribute, a non-NULL value other than the
    row's own non-NULL value.

    Per customer and attribute, a feed day is summarised by its smallest and largest non-NULL
    value; consecutive days with one and the same value form a run. For a row with value x on
    day d, the next feed day closes it unless that day's single value is x, in which case the
    first day after that run does. Window functions over the day summaries give these days, so
    no row is ever compared with every later feed line of its customer.
    """
    start = max_key(dim, "customer_key")
    keyed = assign_surrogate_keys(
        feed_rows, ["batch_date", F.col("customer_id").asc_nulls_first(), "line_no"], "customer_key", start)

    long = feed_rows.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", "batch_date",
        F.explode(F.array(*[F.struct(F.lit(a).alias("attr"), F.col(a).alias("v")) for a in ATTRS])).alias("p")) \
        .select("customer_id", "batch_date", "p.attr", "p.v").filter(F.col("v").isNotNull())
    days = long.groupBy("customer_id", "attr", F.col("batch_date").alias("day")).agg(
        F.min("v").alias("lo"), F.max("v").alias("hi"))
    days = days.select("customer_id", "attr", "day", F.col("lo").alias("u"), (F.col("lo") != F.col("hi")).alias("multi"))
    w = Window.partitionBy("customer_id", "attr").orderBy("day")
    prev_u, prev_multi = F.lag("u").over(w), F.lag("multi").over(w)
    seq = days.withColumn("_change", prev_u.isNull() | F.col("multi") | prev_multi | (F.col("u") != prev_u))
    after = w.rowsBetween(1, Window.unboundedFollowing)
    seq = seq.withColumn("_next_run", F.first(F.when(F.col("_change"), F.col("day")), ignorenulls=True).over(after))
    seq = seq.select("customer_id", "attr", "day", "u", "multi", "_next_run",
                     F.lead("day").over(w).alias("n1"), F.lead("u").over(w).alias("u1"),
                     F.lead("multi").over(w).alias("m1"), F.lead("_next_run").over(w).alias("c1"))

    def closes(x: Column, n1: Column, u1: Column, m1: Column, c1: Column) -> Column:
        return F.when(x.isNull() | n1.isNull(), F.lit(None).cast("date")) \
            .when(m1 | (u1 != x), n1).otherwise(c1)

    def per_attr(rows: DataFrame, key_cols: list[str]) -> DataFrame:
        return rows.select(*key_cols, F.explode(F.array(
            *[F.struct(F.lit(a).alias("attr"), F.col(a).alias("x")) for a in ATTRS])).alias("p")) \
            .select(*key_cols, "p.attr", "p.x")

    ins = per_attr(keyed.filter(F.col("customer_id").isNotNull()), ["customer_key", "customer_id", "batch_date"])
    ins_close = (ins.join(seq.withColumnRenamed("day", "batch_date"), ["customer_id", "attr", "batch_date"], "left")
                 .select("customer_key", closes(F.col("x"), F.col("n1"), F.col("u1"), F.col("m1"), F.col("c1")).alias("d"))
                 .groupBy("customer_key").agg(F.min("d").alias("_close_day")))

    head = seq.groupBy("customer_id", "attr").agg(
        F.min_by(F.struct("day", "u", "multi", "_next_run"), F.col("day")).alias("h"))
    cur = per_attr(scd2_current(dim), ["customer_key", "customer_id"])
    cur_close = (cur.join(head, ["customer_id", "attr"], "left")
                 .select("customer_key", closes(F.col("x"), F.col("h.day"), F.col("h.u"), F.col("h.multi"),
                                                F.col("h._next_run")).alias("d"))
                 .groupBy("customer_key").agg(F.min("d").alias("_close_day")))

    closed_at = as_of_midnight(F.col("_close_day"))
    new_rows = keyed.join(ins_close, "customer_key", "left").select(
        "customer_key", "customer_id", *ATTRS, as_of_midnight(F.col("batch_date")).alias("effective_date"),
        closed_at.alias("end_date"), F.col("_close_day").isNull().alias("is_current"),
        F.col("batch_date").alias("_from"), closed_at.alias("_closed"),
        F.lit(None).cast("timestamp_ntz").alias("_orig_end"), F.lit(None).cast("boolean").alias("_orig_current"))
    history = dim.filter(~F.col("is_current") | F.col("is_current").isNull()).select(
        *CUSTOMER_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("_closed"),
        F.col("end_date").alias("_orig_end"), F.col("is_current").alias("_orig_current"))
    now = scd2_current(dim).join(cur_close, "customer_key", "left")
    closed = F.col("_close_day").isNotNull()
    updated = now.select(
        "customer_key", "customer_id", *ATTRS, "effective_date",
        F.when(closed, closed_at).otherwise(F.col("end_date")).alias("end_date"),
        F.when(closed, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
        F.when(closed, closed_at).alias("_closed"), F.col("end_date").alias("_orig_end"),
        F.col("is_current").alias("_orig_current"))
    old_rows = history.unionByName(updated).withColumn("_from", F.lit(None).cast("date"))
    return old_rows.unionByName(new_rows)
