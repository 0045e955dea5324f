"""URL filtering: hand-written rules first, then exact membership in a list of blocked hosts.

The list is held as a Bloom filter cascade. Level 0 encodes the listed keys. Level 1 encodes the
keys of the corpus that level 0 wrongly accepts, level 2 the listed keys that level 1 wrongly
accepts, and so on until a level makes no mistake. A key's answer is the parity of the first level
that rejects it, which is exact for every key of the universe the cascade was built over, so
urls are judged in the scan without joining them with the list.

Null urls, and urls without ``://``, have an empty host and path, fit no rule and are allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.bloom import KeyFilter
from starload.session import work_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Levels shrink a hundredfold each. More are needed only if a listed and an unlisted key share a hash.
MOST_LEVELS = 24


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule as struct(verdict, rule), null where none fits.

    ``rules`` holds (verdict, host + path) pairs. A rule fits its host and all subdomains when the
    path starts with the rule's path. Of equally long rules the one with the longer host wins.
    """
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), -r[1].index("/"), r[0])):
        cut = rule.index("/")
        on_host = (host == rule[:cut]) | host.endswith("." + rule[:cut])
        fits.append(F.when(on_host & path.startswith(rule[cut:]),
                           F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<verdict:string,rule:string>")


@dataclass
class Cascade:
    """Bloom filters of alternating meaning."""

    levels: list[KeyFilter]

    def depth(self, hashes: np.ndarray) -> np.ndarray:
        """Number of leading levels that accept each key."""
        out = np.zeros(len(hashes), dtype=np.int32)
        alive = np.arange(len(hashes))
        for level in self.levels:
            alive = alive[level.accepts(hashes[alive])]
            out[alive] += 1
        return out

    def depth_column(self, key: Column) -> Column:
        @F.pandas_udf("int")
        def depth(hashes: pd.Series) -> pd.Series:
            return pd.Series(self.depth(hashes.to_numpy()))

        return depth(F.xxhash64(key))

    def contains(self, key: Column) -> Column:
        """True for listed keys; exact for every key of the universe."""
        return self.depth_column(key) % 2 == 1


def build_cascade(universe: DataFrame, bits_per_key: int = 10, max_bytes: int = 64 << 20) -> Cascade | None:
    """Cascade over ``universe`` (key string, listed boolean; keys distinct).

    Returns None when the first level would exceed ``max_bytes``, the most that is sent to every
    task, or when levels cannot tell two keys apart; callers then join with the list instead.
    """
    path = f"{work_dir(universe.sparkSession, 'url_keys')}/keys"
    universe.write.parquet(path)
    left = universe.sparkSession.read.parquet(path)
    cascade = Cascade([])
    while True:
        level = len(cascade.levels)
        encoded = left.filter(F.col("listed") == (level % 2 == 0))
        count = encoded.count()
        if not count:
            return cascade
        if count * bits_per_key > 8 * max_bytes or level == MOST_LEVELS:
            return None
        keys = encoded.select(F.xxhash64("key").alias("h"))
        cascade.levels.append(KeyFilter.of(keys, bits_per_key, max_bytes, salt=level, count=count))
        left = left.filter(cascade.depth_column(F.col("key")) == level + 1)


def mostly_blocked_hosts(judged: DataFrame) -> DataFrame:
    """Every host once (key, listed): listed when rules block more of its urls than they allow."""
    votes = F.when(F.col("verdict") == "block", 1).when(F.col("verdict") == "allow", -1).otherwise(0)
    return judged.groupBy(F.col("host").alias("key")).agg((F.sum(votes) > 0).alias("listed"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], max_bytes: int = 64 << 20) -> DataFrame:
    """page_id, host, path, rule, verdict for every row of ``pages`` (page_id, url; other columns are ignored).

    Urls without a rule are blocked when their host is listed by :func:`mostly_blocked_hosts`.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = parts.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
    universe = mostly_blocked_hosts(ruled.select("host", "fit.verdict"))
    cascade = build_cascade(universe, max_bytes=max_bytes)
    if cascade is None:
        ruled = ruled.join(universe.withColumnRenamed("key", "host"), "host", "left")
        listed = F.col("listed")
    else:
        listed = cascade.contains(F.col("host"))
    by_method = F.when(listed, "block").otherwise("allow")
    return ruled.select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                        F.coalesce("fit.verdict", by_method).alias("verdict"))
