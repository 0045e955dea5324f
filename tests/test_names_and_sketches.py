"""Location-name hints and approximate aggregates against brute-force Python."""

import collections
import unicodedata

import pytest

from starload import jobs
from starload.functions.text import fold_apostrophe_nfc_text, fold_text
from tests.oracle import data_root


def _levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _raw(spark, root):
    return spark.read.parquet(f"{root}/rental_records.parquet").select(
        "rental_location.pickup_location", "rental_location.dropoff_location", "customer_id", "car.make",
        "amount").collect()


def _locations(spark, root):
    return [(r.location_key, r.location_name) for r in spark.read.parquet(f"{root}/locations.parquet").collect()]


def test_folding_rules():
    assert fold_text("  Lúnmarsh  -  Downtown ") == "lunmarsh - downtown"
    assert fold_text("Saint Orla's") == fold_text("SAINT ORLAS")
    assert fold_text(unicodedata.normalize("NFD", "Lúnmarsh")) == "lunmarsh"
    assert fold_apostrophe_nfc_text(unicodedata.normalize("NFD", "Lú'n ")) == "lún"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_location_name_reconcile_brute_force(spark, scale):
    root = data_root(scale)
    locs = _locations(spark, root)
    names = {n for _, n in locs}
    counts = collections.Counter()
    for r in _raw(spark, root):
        for n in {r.pickup_location, r.dropoff_location} - {None}:
            counts[n] += 1
    expected = {}
    for name, n in counts.items():
        if name in names:
            continue
        best = min((_levenshtein(fold_text(name), fold_text(ln)), k) for k, ln in locs)
        expected[name] = (best[1], best[0], n) if best[0] <= 3 else (None, None, n)
    got = {r.location_name: (r.suggested_key, r.distance, r.rows)
           for r in jobs.location_name_reconcile(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unmatched_location_names_brute_force(spark, scale):
    root = data_root(scale)
    locs = _locations(spark, root)
    names = {n for _, n in locs}
    counts = collections.Counter()
    for r in _raw(spark, root):
        for role, n in (("pickup", r.pickup_location), ("dropoff", r.dropoff_location)):
            if n is not None and n not in names:
                counts[(role, n)] += 1
    expected = {}
    for (role, n), c in counts.items():
        hits = [k for k, ln in locs if fold_apostrophe_nfc_text(ln) == fold_apostrophe_nfc_text(n)]
        expected[(role, n)] = (c, min(hits) if hits else None)
    got = {(r.role, r.location_name): (r.rows, r.folded_match)
           for r in jobs.unmatched_location_names(spark, root).collect()}
    assert got == expected


def test_approx_distinct_within_error(spark):
    root = data_root("sf0.01")
    exact = collections.defaultdict(set)
    rows = collections.Counter()
    for r in _raw(spark, root):
        if r.pickup_location is not None and r.customer_id is not None:
            exact[r.pickup_location].add(r.customer_id)
            rows[r.pickup_location] += 1
    got = jobs.approx_distinct_customers_per_location(spark, root).collect()
    assert {r.pickup_location for r in got} == set(exact)
    close = 0
    for r in got:
        truth = len(exact[r.pickup_location])
        assert r.rows == rows[r.pickup_location]
        assert abs(r.approx_customers - truth) <= 0.2 * truth
        close += abs(r.approx_customers - truth) <= 0.1 * truth
    assert close >= 0.9 * len(got)


def test_approx_quantiles_within_rank_error(spark):
    root = data_root("sf0.01")
    groups = collections.defaultdict(list)
    for r in _raw(spark, root):
        if r.make is not None and r.amount is not None:
            groups[r.make].append(r.amount)
    for r in jobs.approx_amount_quantiles(spark, root).collect():
        values = sorted(groups[r.make])
        n = len(values)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            assert v in values
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
