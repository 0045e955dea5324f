"""Every figure of the data-quality summary equals the check it is taken from, as stated in SQL."""

import pytest

from starload import jobs
from starload.plans import facts, quality
from starload.plans.audit import CONSTRAINT_SUBJECTS
from starload.sources import customer_feed
from tests.oracle import data_root, duckdb_rows

PER_BATCH = {"load": facts.LOAD_ROW_COUNTS_SQL, "missing_key": facts.UNRESOLVED_KEY_COUNTS_SQL, "rule": facts.BUSINESS_RULE_CHECK_SQL}
GROUPED = {
    "feed_line": f"SELECT status, count(*) FROM ({customer_feed.CUSTOMER_FEED_PARSE_SQL}) GROUP BY 1",
    "constraint": f"SELECT concat_ws('.', table_name, column_name, rule), count(*) FROM ({quality.KEY_CONSTRAINT_CHECK_SQL}) GROUP BY 1",
    "foreign_key": f'SELECT key_name, sum("rows") FROM ({quality.FOREIGN_KEY_CHECK_SQL}) GROUP BY 1',
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_figures_equal_their_checks(spark, scale):
    root = data_root(scale)
    rows = jobs.data_quality_summary(spark, root).collect()
    got = {(r["check"], r["subject"]): r["value"] for r in rows}
    assert len(got) == len(rows)

    expected = {}
    for check, sql in PER_BATCH.items():
        columns, found = duckdb_rows(sql, root)
        for i, column in enumerate(columns):
            if column != "batch_date":
                expected[check, column] = sum(row[i] or 0 for row in found)
    for check, sql in GROUPED.items():
        expected |= {(check, subject): int(value) for subject, value in duckdb_rows(sql, root)[1]}

    assert {k: v for k, v in got.items() if v} == {k: v for k, v in expected.items() if v}
    assert {k for k in expected if k[0] in PER_BATCH} == {k for k in got if k[0] in PER_BATCH}
    assert {f"{t}.{c}.duplicate" for t, c in CONSTRAINT_SUBJECTS} <= {s for check, s in got if check == "constraint"}
