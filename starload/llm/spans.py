"""Positions of pattern matches in a text, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MATCH = "struct<start:int,end:int,value:string>"


def matches(text: Column, pattern: str, possible: Column) -> Column:
    """All leftmost non-overlapping matches of a Java ``pattern`` as an array of start, end (exclusive) and value.

    Positions are code points. Where ``possible`` is false the pattern is not tried. What lies between
    the matches comes from splitting the text at them, so starts are running sums of lengths.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        found = F.struct(start.alias("start"), end.alias("end"), part["hit"].alias("value"))
        return F.struct(end.alias("at"), F.when(part["hit"].isNull(), state["found"])
                        .otherwise(F.concat(state["found"], F.array(found))).alias("found"))

    none = F.array().cast(f"array<{MATCH}>")
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(possible, F.aggregate(parts, start, add, lambda s: s["found"])).otherwise(none)


def words_before(text: Column, start: Column, reach: int = 32) -> Column:
    """Up to ``reach`` characters before a position, lower-cased."""
    first = F.greatest(start - reach, F.lit(0))
    return F.lower(F.substring(text, first + 1, start - first))
