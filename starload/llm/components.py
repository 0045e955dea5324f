"""Connected components of a link table, without gathering a component anywhere.

Links are rewired towards the smallest id: first every node points its larger neighbours at its
smallest neighbour, then every node points its smaller neighbours there. Both steps are one
aggregation and one join, so a node with very many links is summed before the shuffle and its
join can be split. A few rounds leave one link from each node to its component's smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.session import ensure_checkpoint_dir


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has long columns a and b. Returns id, component_id (the smallest id) for every id that has a link."""
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    state = None
    while True:
        around = _both_ways(edges)
        smallest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        # Larger neighbours go to the smallest one.
        up = around.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        up = up.union(smallest.filter("m < a").select("a", F.col("m").alias("b"))).distinct()
        lowest = up.groupBy("a").agg(F.min("b").alias("m"))
        # Smaller neighbours, and the node itself, go to the smallest one.
        down = up.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                             F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = down.select("e.*").filter("a <> b").distinct().checkpoint()
        # Equal sums twice in a row mean that no link moved.
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("id")).distinct()
    return (edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
            .union(roots.select("id", F.col("id").alias("component_id"))))
