"""Files larger than one task's share: JSON arrays and feed files read in byte ranges."""

import json
import os
import random

import pytest
from pyspark.sql import functions as F

from starload.schemas import RENTAL_JSON
from starload.session import work_dir
from starload.sources.customer_feed import scan_customer_csv
from starload.sources.json_ranges import json_objects, step
from starload.sources.rentals_json import scan_rentals_json

# Made-up texts that hold what ends objects and texts elsewhere.
TEXTS = ["", "}", "{", '"', '\\"', "\\", "}\\", '{"a": "}"}', "],[", "é}ü", "line\nbreak}", "plain", None, "x" * 700]


@pytest.fixture
def small_ranges(spark):
    key = "spark.sql.files.maxPartitionBytes"
    before = {k: spark.conf.get(k) for k in (key, "spark.sql.files.openCostInBytes")}
    spark.conf.set(key, "997"), spark.conf.set("spark.sql.files.openCostInBytes", "997")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def _write(folder, name, text):
    path = os.path.join(folder.removeprefix("file:"), name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def _rentals(n, seed):
    pick = random.Random(seed)

    def text():
        return pick.choice(TEXTS)

    return [{"rental_id": f"r{i}", "customer_id": text(), "car": pick.choice([None, {"make": text(), "model": text(), "year": i}]),
             "rental_period": {"start_date": text(), "end_date": "}"}, "rental_location": {}, "amount": i / 7, "quantity": i} for i in range(n)]


@pytest.mark.parametrize("indent", [None, 2])
def test_ranges_give_the_rows_of_a_whole_read(spark, small_ranges, indent):
    folder = work_dir(spark, "large_json")
    for day in (1, 2):
        _write(folder, f"car_rental_2025070{day}.json", json.dumps(_rentals(300, day), indent=indent, ensure_ascii=day == 1))
    whole = scan_rentals_json(spark, f"{folder}/*.json")
    parts = scan_rentals_json(spark, f"{folder}/*.json", in_ranges=True)
    assert spark.read.text(f"{folder}/*.json", lineSep="}").rdd.getNumPartitions() > 50
    assert parts.columns == whole.columns
    assert sorted(map(repr, parts.collect())) == sorted(map(repr, whole.collect()))


def test_odd_arrays(spark, small_ranges):
    folder = work_dir(spark, "odd_json")
    files = {"empty": ("[]", 0), "blank": ("", 0), "one": ('{"rental_id": "a"}', 1), "mixed": ('[null, 3, {"rental_id": "a"}, {}]\n', 2),
             "cut": ('[{"rental_id": "a"}, {"rental_id": "b", "car": {"make": "x"}, ', 2), "long": (json.dumps([{"rental_id": "}" * 9000}, {}]), 2)}
    for name, (text, n) in files.items():
        path = _write(folder, f"{name}.json", text)
        found = json_objects(spark, path).select(F.from_json("element", RENTAL_JSON).alias("r")).collect()
        assert len(found) == n, name
        if name == "cut":
            assert sorted(r.r.rental_id or "" for r in found) == ["", "a"]
    assert max(len(r.r.rental_id or "") for r in found) == 9000


def test_state_after_a_part():
    assert step('{"a": {"b": 1', False) == (False, 1)
    assert step('{"a": "', False) == (True, 1)
    assert step('{ \\" {', True) == (True, 0)
    assert step('", "c": {"d": 2', True) == (False, 0)


def test_lines_of_a_large_feed_file_are_numbered_in_order(spark, small_ranges):
    folder = work_dir(spark, "large_csv")
    lines = [f"C{i},name {i}," + "x" * (i % 50) for i in range(500)]
    for day in (1, 2):
        _write(folder, f"customers_2025070{day}.csv", "\n".join(lines[day:]) + "\n")
    rows = sorted(scan_customer_csv(spark, f"{folder}/*.csv").collect(), key=lambda r: (r.batch_date, r.line_no))
    assert [r.line for r in rows] == lines[1:] + lines[2:]
    assert [r.line_no for r in rows] == [*range(1, 500), *range(1, 499)]
