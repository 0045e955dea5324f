import os

import numpy as np
from pyspark.sql import functions as F

from starload.llm import nearest


def expected(rows, every=20, k=20):
    good = {i: np.array(v, dtype=np.float64) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and np.any(v)}
    ids = np.array(sorted(good))
    x = np.stack([good[i] for i in ids])
    out = []
    for q in ids[ids % every == 0]:
        s = (x * good[q]).sum(axis=1)
        order = [j for j in np.lexsort((ids, -s)) if ids[j] != q][:k]
        out += [(int(q), r, int(ids[j]), float(s[j])) for r, j in enumerate(order, 1)]
    return sorted(out)


def test_results_equal_comparing_all(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet"))
    got = sorted(map(tuple, nearest.search(table, F.col("vec_id") % 20 == 0, block=128).collect()))
    assert got == expected([(r.vec_id, r.embedding) for r in table.collect()])


# Vectors made up for the test: clusters, a third of all rows equal, and odd rows.
def test_orderings_alone_find_clusters_and_odd_rows_are_passed_over(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((60, 16)) * 4
    rows = [(i, (centres[i % 60] + 0.1 * rng.standard_normal(16)).tolist()) for i in range(2400)]
    rows = [(i, [10.0] * 16 if i % 3 == 1 else v) for i, v in rows]
    rows += [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [None] * 16), (9080, []), (20, rows[20][1])]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, rank int")
    wanted = expected([(r.vec_id, r.embedding) for r in table.collect()])
    assert sorted(map(tuple, nearest.search(table, F.col("vec_id") % 20 == 0, block=64).collect())) == wanted
    alone = {(r.query_id, r.vec_id) for r in nearest.search(table, F.col("vec_id") % 20 == 0, block=64, sweep=False).collect()}
    assert len(alone & {(q, v) for q, _, v, _ in wanted}) > 0.9 * len(wanted)


def test_no_vectors(spark):
    assert nearest.search(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0


def test_curve_visits_neighbouring_cells():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = nearest.hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


# Vectors made up for the test.
def test_each_vector_length_is_searched(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.standard_normal(8 if i % 7 else 12).tolist()) for i in range(700)] + [(1000, [1.0] * 13)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    held = [(r.vec_id, r.embedding) for r in table.collect()]
    wanted = sorted(row for n in (8, 12) for row in expected([r for r in held if len(r[1]) == n]))
    assert sorted(map(tuple, nearest.search(table, F.col("vec_id") % 20 == 0, block=64).collect())) == wanted
