"""Readers: JSON day files with a fixed schema, raw CSV feed files, whole tables."""

import os

import pytest
from pyspark.errors import AnalysisException

from starload.session import work_dir
from starload.sources.customer_feed import parse_customer_lines, scan_customer_csv
from starload.sources.rentals_json import scan_rentals_json
from starload.sources.tables import scan_table
from tests.oracle import data_root

# Made-up day file: a pretty-printed array with a mistyped year, a text amount and absent fields.
DAY_FILE = """[
  {"rental_id": "R1", "customer_id": "C1", "car": {"make": "A", "model": "B", "year": 2020},
   "rental_period": {"start_date": "2025-07-01", "end_date": "2025-07-03"},
   "rental_location": {"pickup_location": "P", "dropoff_location": "Q"}, "amount": 10.5, "quantity": 2},
  {"rental_id": "R2", "customer_id": "C2", "car": {"make": "A", "model": "B", "year": "old"},
   "amount": "cheap", "quantity": 1},
  {"rental_id": "R3"}
]
"""


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_json_day_files(spark):
    folder = _local(work_dir(spark, "json_days"))
    for day in ("20250701", "20250702"):
        with open(os.path.join(folder, f"car_rental_{day}.json"), "w") as f:
            f.write(DAY_FILE)
    rows = sorted(scan_rentals_json(spark, os.path.join(folder, "*.json")).collect(),
                  key=lambda r: (r.batch_date, r.rental_id))
    assert len(rows) == 6
    r1, r2, r3 = rows[:3]
    assert (r1.car.year, r1.amount, r1.quantity, str(r1.batch_date)) == (2020, 10.5, 2, "2025-07-01")
    assert (r2.car.make, r2.car.year, r2.amount, r2.quantity) == ("A", None, None, 1)
    assert r3.customer_id is None and r3.car is None
    assert str(rows[3].batch_date) == "2025-07-02"


def test_missing_day_file_raises(spark):
    with pytest.raises(AnalysisException):
        scan_rentals_json(spark, _local(work_dir(spark, "json_missing")) + "/car_rental_20250701.json").collect()


def test_raw_csv_feed_files(spark):
    folder = _local(work_dir(spark, "csv_days"))
    # Made-up feed file with a quoted comma, a doubled quote and an empty field.
    with open(os.path.join(folder, "customers_20250701.csv"), "w") as f:
        f.write('C1,"Doe, Jane",jane@x.example,555\nC2,"say ""hi""",,\n')
    lines = scan_customer_csv(spark, os.path.join(folder, "*.csv"))
    got = [tuple(r)[2:] for r in parse_customer_lines(lines).orderBy("line_no").collect()]
    assert got == [("ok", "C1", "Doe, Jane", "jane@x.example", "555"), ("ok", "C2", 'say "hi"', None, None)]
    assert {str(r.batch_date) for r in lines.collect()} == {"2025-07-01"}


def test_scan_table_reads_parquet(spark):
    assert scan_table(spark, data_root("sf0.001"), "locations").count() == 37


def test_empty_and_truncated_day_files(spark):
    from starload.plans.facts import Dimensions, build_rentals_fact, load_row_counts
    folder = _local(work_dir(spark, "json_odd"))
    with open(os.path.join(folder, "car_rental_20250701.json"), "w") as f:
        f.write("[]\n")
    # Made-up truncated file: the array is cut off in the middle of an element.
    with open(os.path.join(folder, "car_rental_20250702.json"), "w") as f:
        f.write(DAY_FILE[:200])
    raw = scan_rentals_json(spark, os.path.join(folder, "*.json"))
    rows = raw.collect()
    assert all(r.rental_id is None for r in rows)
    root = data_root("sf0.001")
    dims = Dimensions(locations=scan_table(spark, root, "locations"), cars=scan_table(spark, root, "cars"),
                      calendar=scan_table(spark, root, "calendar"), customers=scan_table(spark, root, "customer_versions"))
    assert build_rentals_fact(raw, dims).count() == 0
    counts = load_row_counts(raw, dims).collect()
    assert sum(r.rows_read for r in counts) == len(rows) and sum(r.rows_loaded for r in counts) == 0


def test_very_long_quoted_field_parses(spark):
    # A made-up name.
    line = '"C1","' + 'a,""b' * 25000 + '",x@example.com,'
    df = spark.createDataFrame([(None, 1, line)], "batch_date date, line_no int, line string")
    row = parse_customer_lines(df).first()
    assert row.status == "ok" and row.name == 'a,"b' * 25000
