"""The fact table in other formats than Parquet."""

import os

import pytest

from starload import jobs
from starload.schemas import FACT_COLUMNS, RENTALS_FACT_STORED
from starload.session import work_dir
from starload.sources.tables import FACT_EXPORT_SQL, FILE_FORMATS, Tables, export_fact, read_fact, write_fact
from tests.oracle import assert_same, data_root, duckdb_rows


def test_fact_is_stored_in_another_file_format(spark):
    fact = Tables(spark, data_root("sf0.001")).loaded_rentals
    target = work_dir(spark, "orc_fact")
    write_fact(fact, target, format="orc")
    write_fact(fact, target, format="orc")
    stored = spark.read.orc(target).select(*FACT_COLUMNS)
    assert sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, fact.select(*FACT_COLUMNS).collect()), key=repr)


def test_a_connector_appends_only(spark):
    fact = Tables(spark, data_root("sf0.001")).loaded_rentals
    with pytest.raises(ValueError, match="cannot replace"):
        write_fact(fact, "rentals_fact", format="noop")
    write_fact(fact, "rentals_fact", replace_batch=False, format="noop")


# Made-up ids with everything that text files tend to lose.
HARD_TEXTS = ["", None, " ", " a ", "a,b", 'say "x"', '"', '""', "two\nlines", "two\r\nlines", "\r", "\\", "\\n", "\\\\n", "\\N", "\\\\N", "NULL",
              "\\\n", "é", "é", "tab\t", "#x", "trailing\\", "'", " ", "None", "{}"]


def _hard_fact(spark):
    fact = Tables(spark, data_root("sf0.001")).loaded_rentals.select(*FACT_COLUMNS)
    rows = [tuple(r) for r in fact.limit(len(HARD_TEXTS)).collect()]
    numbers = [0.1 + 0.2, 1e300, -0.0, 5e-324, 1 / 3]
    rows = [(text, *(None if i == 3 else v for v in row[1:7]), numbers[i % 5], *row[8:]) for i, (text, row) in enumerate(zip(HARD_TEXTS, rows))]
    return spark.createDataFrame(rows + rows[:3], RENTALS_FACT_STORED)


@pytest.mark.parametrize("format", FILE_FORMATS)
def test_every_format_gives_back_what_was_appended(spark, format):
    fact = _hard_fact(spark)
    target = work_dir(spark, "hard_fact")
    for _ in range(2):
        write_fact(fact, target, replace_batch=False, format=format)
    stored = [tuple(r) for r in read_fact(spark, target, format).collect()]
    assert sorted(map(repr, stored)) == sorted(2 * [repr(tuple(r)) for r in fact.collect()])


def test_options_hold_for_both_directions(spark):
    fact, target = _hard_fact(spark), work_dir(spark, "piped_fact")
    options = {"sep": "|", "header": "true", "compression": "gzip"}
    held = export_fact(spark, fact, {"csv": target}, {"csv": options})
    assert sorted(repr(tuple(r)[1:]) for r in held.collect()) == sorted(repr(tuple(r)) for r in fact.collect())


def test_unknown_format_writes_nothing(spark):
    fact, target = _hard_fact(spark), work_dir(spark, "unknown_fact")
    with pytest.raises(ValueError, match="xml"):
        export_fact(spark, fact, {"parquet": target, "xml": target})
    assert not [f for f in os.listdir(target.removeprefix("file:")) if f != ".crc"]


def test_export_holds_the_loaded_fact_in_every_format(spark):
    root = data_root("sf0.001")
    columns, expected = duckdb_rows(FACT_EXPORT_SQL, root)
    got = jobs.fact_export(spark, root)
    assert got.columns == columns
    assert_same([tuple(r) for r in got.collect()], expected)
