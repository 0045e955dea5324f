"""Read JSON arrays of objects in byte ranges, so that many tasks share one large file.

Spark cuts the files into ranges as it does for plain text, with ``}`` as the end of a line. Where a range begins, it isn't
known whether that place lies inside a text or inside an object. A first pass finds out what each range does to both states,
whatever they were before it; running sums over the ranges of a file give the state at every range's start. A second pass
then takes the objects apart. Only an object that lies across a border is put together from the pieces of its ranges.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ESCAPED = re.compile(r"\\.", re.DOTALL)


def step(part: str, inside: bool) -> tuple[bool, int]:
    """State after a part and the ``}`` that ends it: whether a text is open, and by how many the open objects have changed."""
    segments = (ESCAPED.sub("", part) if "\\" in part else part).split('"')
    after = inside ^ (len(segments) % 2 == 0)
    return after, sum(s.count("{") for s in segments[inside::2]) - (not after)


def _by_range(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[tuple[str, int], list[str]]]:
    """The parts of each range, batch by batch."""
    for batch in batches:
        for key, parts in batch.groupby(["file", "start"], sort=False)["value"]:
            yield key, parts.tolist()


def _effects(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each range, the change of open objects if it begins outside and inside a text, and whether it ends in the other state."""
    found: dict[tuple[str, int], list] = {}
    for key, parts in _by_range(batches):
        states = found.setdefault(key, [False, 0, True, 0])
        for part in parts:
            for i in (0, 2):
                states[i], change = step(part, states[i])
                states[i + 1] += change
    yield pd.DataFrame([(*key, int(s[0]), s[1], s[3]) for key, s in found.items()], columns=["file", "start", "flips", "outside", "inside"])


def json_objects(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``file`` and ``element`` (JSON text) of every object in files that hold one array of objects, or one object each.

    Null and other elements that aren't objects are left out. An object that the file's end cuts off may come as incomplete
    text, which parses to NULLs. Compressed files can't be cut and are one range.
    """
    text = spark.read.text(path, lineSep="}").select(F.col("_metadata.file_path").alias("file"),
                                                     F.col("_metadata.file_block_start").alias("start"), "value")
    effects = text.mapInPandas(_effects, "file string, start bigint, flips int, outside bigint, inside bigint")
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    opened = effects.withColumn("in_text", F.coalesce(F.sum("flips").over(before), F.lit(0)) % 2 == 1)
    change = F.when(F.col("in_text"), F.col("inside")).otherwise(F.col("outside"))
    # One row per range, which is as many as Spark's driver lists to plan the scan.
    rows = opened.select("file", "start", "in_text", F.coalesce(F.sum(change).over(before), F.lit(0)).alias("depth")).collect()
    states = spark.sparkContext.broadcast({(r["file"], r["start"]): (r["in_text"], r["depth"]) for r in rows})

    def take_apart(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, inside, depth, held, whole = None, False, 0, [], True
        for at, parts in _by_range(batches):
            done = []
            if at != key:
                if held:
                    done.append((*key, "begins" if whole else "goes on", "".join(held)))
                key, held = at, []
                inside, depth = states.value[at]
                whole = depth == 0
            for part in parts:
                if depth == 0:
                    if "{" not in part:
                        continue
                    part, whole = part[part.index("{"):], True
                inside, change = step(part, inside)
                depth += change
                held.append(part + "}")
                if depth == 0:
                    done.append((*key, "whole" if whole else "ends", "".join(held)))
                    held, whole = [], True
            yield pd.DataFrame(done, columns=["file", "start", "kind", "element"])
        if held:
            yield pd.DataFrame([(*key, "begins" if whole else "goes on", "".join(held))], columns=["file", "start", "kind", "element"])

    found = text.mapInPandas(take_apart, "file string, start bigint, kind string, element string")
    # At most two pieces per range; a range's end of an object comes before its beginning of the next.
    place = F.struct("start", F.col("kind") == "begins")
    number = F.count_if(F.col("kind") == "begins").over(Window.partitionBy("file").orderBy(place))
    joined = (found.filter("kind <> 'whole'").withColumn("place", place).withColumn("number", number).groupBy("file", "number")
              .agg(F.sort_array(F.collect_list(F.struct("place", "element"))).alias("pieces"), F.bool_or(F.col("kind") == "ends").alias("ended"))
              .filter("ended").select("file", F.array_join("pieces.element", "").alias("element")))
    return found.filter("kind = 'whole'").select("file", "element").unionByName(joined)
