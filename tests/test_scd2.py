"""Type 2 merges, the literal merge and the multi-day replay against a plain-Python model."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starload import jobs
from starload.operators.keys import global_rank
from starload.schemas import CUSTOMER_COLUMNS
from starload.sources.customer_feed import parse_customer_lines
from tests import scd2_model as model
from tests.oracle import data_root


def _dim_rows(df):
    return [r.asDict() for r in df.select(*CUSTOMER_COLUMNS).collect()]


def _canon(rows):
    return sorted(tuple(r[c] for c in CUSTOMER_COLUMNS) for r in rows)


def _feed_by_day(spark, root):
    lines = spark.read.parquet(f"{root}/customer_feed.parquet").collect()
    days = {}
    for r in sorted(lines, key=lambda r: (r.batch_date, r.line_no)):
        days.setdefault(r.batch_date, []).append((r.line_no, r.line))
    return days


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_parse_matches_model(spark, scale):
    root = data_root(scale)
    got = {(r.batch_date, r.line_no): tuple(r)[2:] for r in jobs.customer_feed_parse(spark, root).collect()}
    for day, lines in _feed_by_day(spark, root).items():
        for line_no, line in lines:
            assert got[(day, line_no)] == model.parse(line), line


def test_feed_parse_edge_lines(spark):
    # Made-up feed lines covering quoting, empty fields and malformed counts.
    lines = ['C1,"Doe, Jane",j@x.example,555', 'C2,"say ""hi""",,', '', 'customer_id,name,email,phone',
             'C3,a,b', 'C4,a,b,c,d', ',a,b,c', '"",a,b,c', 'C5,"",b,c', 'C6,a"b,c,d', 'C7,"a"b,c,d']
    df = spark.createDataFrame([(dt.date(2025, 1, 1), i, l) for i, l in enumerate(lines)],
                               "batch_date date, line_no int, line string")
    got = [tuple(r)[2:] for r in parse_customer_lines(df).orderBy("line_no").collect()]
    assert got == [model.parse(l) for l in lines]
    assert got[0] == ("ok", "C1", "Doe, Jane", "j@x.example", "555")
    assert got[1] == ("ok", "C2", 'say "hi"', None, None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merge_first_day_matches_model(spark, scale):
    root = data_root(scale)
    start = _dim_rows(spark.read.parquet(f"{root}/customer_versions.parquet"))
    days = _feed_by_day(spark, root)
    first = min(days)
    feed = [model.parse(l)[1:] for _, l in days[first] if model.parse(l)[0] == "ok"]
    expected = model.merge_day(start, feed, first)
    assert _canon(_dim_rows(jobs.customer_scd2_merge(spark, root))) == _canon(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_literal_first_day_matches_model(spark, scale):
    root = data_root(scale)
    start = _dim_rows(spark.read.parquet(f"{root}/customer_versions.parquet"))
    days = _feed_by_day(spark, root)
    first = min(days)
    rows = [(n, *model.parse(l)[1:]) for n, l in days[first] if model.parse(l)[0] == "ok"]
    rows += [(n, None, *_raw_fields(l)) for n, l in days[first] if model.parse(l)[0] == "no_id"]
    expected = model.literal_day(start, rows, first)
    assert _canon(_dim_rows(jobs.customer_scd2_literal(spark, root))) == _canon(expected)


def _raw_fields(line):
    f = model.split_csv(line)
    return [v if v != "" else None for v in f[1:]]


def _replay_model(spark, root, literal=False):
    dim = _dim_rows(spark.read.parquet(f"{root}/customer_versions.parquet"))
    for day, lines in sorted(_feed_by_day(spark, root).items()):
        parsed = [(n, model.parse(l)) for n, l in lines]
        if literal:
            rows = [(n, *p[1:]) for n, p in parsed if p[0] == "ok"]
            rows += [(n, None, *_raw_fields(l)) for (n, p), (_, l) in zip(parsed, lines) if p[0] == "no_id"]
            dim = model.literal_day(dim, rows, day)
        else:
            dim = model.merge_day(dim, [p[1:] for _, p in parsed if p[0] == "ok"], day)
    return dim


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_replay_matches_day_by_day_model(spark, scale):
    root = data_root(scale)
    assert _canon(_dim_rows(jobs.customer_dim_replay(spark, root))) == _canon(_replay_model(spark, root))


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_global_rank_equals_row_number(spark, partitions):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    got = global_rank(df, ["k"], partitions=partitions).collect()
    assert sorted((r.k, r.rank) for r in got) == [(k, k + 1) for k in range(5000)]
