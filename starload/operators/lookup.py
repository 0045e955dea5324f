"""Dimension lookups: swap business values for surrogate keys with a left equi-join.

A miss or a NULL business value gives a NULL key; every matching dimension row yields a
row. Dimensions are projected to their lookup columns before joining, so only those
columns are read. Join strategy is left to Spark: its size-checked broadcast
(``autoBroadcastJoinThreshold``, re-checked at runtime by adaptive execution) takes the
fixed-size dimensions, and a growing one falls back to a sort-merge join, in which
:func:`spread_frequent` deals out the rows of very frequent values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A value with at least this share of the rows is dealt out to so many parts.
FREQUENT_SHARE = 0.001
PARTS = 32


def lookup_key(df: DataFrame, dim: DataFrame, on: Sequence[str] | dict[str, str], key: str,
               as_name: str | None = None, how: str = "left") -> DataFrame:
    """Attach ``dim.key`` (renamed ``as_name``) to ``df`` matching ``df`` columns to dim columns.

    ``on`` is a list of shared column names or a mapping {df column: dim column}.
    """
    mapping = {c: c for c in on} if not isinstance(on, dict) else dict(on)
    out_name = as_name or key
    right = dim.select(*[F.col(d).alias(c) for c, d in mapping.items()], F.col(key).alias(out_name))
    return df.join(right, list(mapping), how)


def spread_frequent(df: DataFrame, dim: DataFrame, column: str, by: str, part: str = "_part") -> tuple[DataFrame, DataFrame]:
    """Add ``part`` to both sides of a left join on ``column``, so that a very frequent value doesn't fill one task.

    The sides are to be joined on ``part`` too. Rows with a frequent value are dealt to parts by their ``by`` column, and the
    dimension rows of that value are in every part. All else is in part 0, except NULL, which matches nothing and is dealt
    out too. Which values are frequent is estimated; the join's result doesn't depend on it. A stream isn't dealt out.
    """
    values = []
    if not df.isStreaming:
        top, rows = df.agg(F.expr(f"approx_top_k({column}, {int(1 / FREQUENT_SHARE)})"), F.count(F.lit(1))).first()
        values = [t["item"] for t in top if t["item"] is not None and t["count"] >= FREQUENT_SHARE * rows]
    dealt = F.when(F.coalesce(F.col(column).isin(values), F.lit(True)), F.pmod(F.xxhash64(by), F.lit(PARTS))).otherwise(0).cast("int")
    parts = F.when(F.col(column).isin(values), F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    return df.withColumn(part, dealt), dim.withColumn(part, F.explode(parts))
