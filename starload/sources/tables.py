"""Reading the warehouse tables and writing the fact table.

Tables are Parquet folders (or any Spark source via ``format``/``options``). The fact sink
partitions by ``batch_date`` and, by default, replaces only the partitions present in the
written rows (dynamic partition overwrite), so loading a batch twice leaves one copy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.schemas import FACT_COLUMNS, RENTALS_FACT_STORED

TABLE_NAMES = ["rental_records", "customer_feed", "customer_versions", "locations", "cars", "calendar",
               "loaded_rentals"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str, format: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Read a whole table ``name`` from the folder ``root``.

    For Parquet the path is ``root/name.parquet``; other formats (for example ``jdbc``)
    receive ``options`` and, where they name no table, ``dbtable=name``.
    """
    if format == "parquet":
        return spark.read.options(**(options or {})).parquet(table_path(root, name))
    opts = {"dbtable": name, **(options or {})}
    return spark.read.format(format).options(**opts).load()


class Tables:
    """Lazy access to the named input tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return scan_table(self.spark, self.root, name)
        raise AttributeError(name)


FILE_FORMATS = ("parquet", "orc", "json", "csv")
# White space counts, and a quote inside a quoted field is doubled.
CSV_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def text_to_csv(df: DataFrame) -> DataFrame:
    r"""Write text columns so that each row stays on one line and NULL differs from empty text.

    A backslash becomes ``\\``, a line feed ``\n``, a carriage return ``\r`` and NULL ``\N``, as database dumps have them.
    Files without line breaks inside fields can be read in parts.
    """
    def code(name: str) -> Column:
        text = F.col(name)
        for plain, coded in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
            text = F.replace(text, F.lit(plain), F.lit(coded))
        return F.coalesce(text, F.lit("\\N"))

    return df.withColumns({name: code(name) for name, kind in df.dtypes if kind == "string"})


def text_from_csv(df: DataFrame) -> DataFrame:
    """Undo :func:`text_to_csv`. The CSV reader gives NULL for empty text."""
    def plain(name: str) -> Column:
        # Double backslashes are taken apart first: what follows one is not a code.
        parts = F.transform(F.split(F.col(name), r"\\\\", -1), lambda part: F.replace(
            F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
        return F.when(F.col(name).isNull(), "").when(F.col(name) != "\\N", F.array_join(parts, "\\"))

    return df.withColumns({name: plain(name) for name, kind in df.dtypes if kind == "string"})


def write_fact(df: DataFrame, target: str, replace_batch: bool = True, format: str = "parquet",
               options: dict[str, str] | None = None, by_batch: bool = False) -> None:
    """Store fact rows partitioned by ``batch_date``.

    With ``replace_batch`` each written batch replaces that batch's partition and leaves
    other batches alone (re-running a day gives one copy); otherwise rows are appended.
    A write with no rows leaves existing partitions in place. ``by_batch`` tells that each batch's rows are
    together already, so they needn't be shuffled to get few files per batch.

    For formats other than files (for example ``jdbc``), ``target`` names the table. Spark can
    only append there, so ``replace_batch`` is refused.
    """
    if format not in FILE_FORMATS:
        if replace_batch:
            raise ValueError(f"{format} cannot replace a batch; append with replace_batch=False")
        df.select(*FACT_COLUMNS).write.format(format).options(**{"dbtable": target, **(options or {})}).mode("append").save()
        return
    mode = "overwrite" if replace_batch else "append"
    rows = df.select(*FACT_COLUMNS)
    if format == "csv":
        rows, options = text_to_csv(rows), {**CSV_OPTIONS, **(options or {})}
    # Rebalance on the partition column so each batch day is written as few, advisory-sized files.
    ((rows if by_batch else rows.hint("rebalance", "batch_date"))
       .write.mode(mode).format(format).options(**(options or {}))
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch_date")
       .save(target))


def read_fact(spark: SparkSession, target: str, format: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Read fact rows stored by :func:`write_fact` with the same format and options: equal rows, columns in table order."""
    options = {**(CSV_OPTIONS if format == "csv" else {}), **(options or {})}
    rows = spark.read.schema(RENTALS_FACT_STORED).options(**options).format(format).load(target).select(*FACT_COLUMNS)
    return text_from_csv(rows) if format == "csv" else rows


def export_fact(spark: SparkSession, fact: DataFrame, targets: dict[str, str], options: dict[str, dict[str, str]] | None = None) -> DataFrame:
    """Append fact rows to one folder per file format and return what each folder then holds, with its ``format``.

    ``targets`` maps formats to folders, ``options`` formats to writer options. With an unknown format nothing is written.
    """
    if unknown := sorted(set(targets) - set(FILE_FORMATS)):
        raise ValueError(f"unknown file formats: {', '.join(unknown)}")
    options = options or {}
    for format, target in targets.items():
        write_fact(fact, target, replace_batch=False, format=format, options=options.get(format))
    held = [read_fact(spark, target, format, options.get(format)).select(F.lit(format).alias("format"), "*") for format, target in targets.items()]
    return reduce(DataFrame.unionByName, held)


# Writing every batch of the loaded fact twice leaves exactly the loaded fact.
FACT_BATCH_WRITE_SQL = "SELECT * FROM loaded_rentals"

# Each format gives back the rows that were appended.
FACT_EXPORT_SQL = """SELECT format, loaded_rentals.*
FROM loaded_rentals, (VALUES ('parquet'), ('orc'), ('json'), ('csv')) formats(format)"""
