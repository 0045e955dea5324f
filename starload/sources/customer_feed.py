"""Customer feed: headerless CSV lines ``customer_id,name,email,phone``.

Lines are parsed with one anchored regular expression per line (JVM-side, no Python):
a field is either enclosed in double quotes, where ``""`` stands for one quote and commas
are kept, or unquoted text without commas that does not start with a quote. A line is
usable only when it splits into exactly four such fields. Rejected lines are kept with
their status so they can be quarantined rather than silently lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.schemas import CUSTOMER_FEED_LINE

HEADER_LINE = "customer_id,name,email,phone"
_FIELD = r'("(?:[^"]|"")*"|(?:[^,"][^,]*)?)'
FOUR_FIELDS = "^" + ",".join([_FIELD] * 4) + "$"
# The same with a possessive repeat inside quotes, which needs no stack however long the field is.
LONG_FIELDS = FOUR_FIELDS.replace(')*"', ')*+"')
FEED_FIELDS = ["customer_id", "name", "email", "phone"]

# Labels of a parsed line, checked in this order.
STATUS_HEADER, STATUS_EMPTY, STATUS_BAD_FIELDS, STATUS_NO_ID, STATUS_OK = (
    "header", "empty", "bad_field_count", "no_id", "ok")


def _field_value(raw: Column) -> Column:
    """Strip enclosing quotes and undouble inner quotes; empty text becomes NULL."""
    quoted = raw.startswith('"')
    value = F.when(quoted, F.regexp_replace(F.substring(raw, F.lit(2), F.length(raw) - 2), '""', '"')).otherwise(raw)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def _raw_fields(line: Column) -> tuple[Column, list[Column]]:
    """Whether the line has exactly four fields, and its four raw (still quoted) fields.

    Lines without a quote character are split on commas; only quoted lines pay for the
    regular expression.
    """
    quoted = line.contains('"')
    plain = F.split(line, ",", -1)
    four = F.when(quoted, line.rlike(LONG_FIELDS)).otherwise(F.size(plain) == 4)
    raw = [F.when(quoted, F.regexp_extract(line, LONG_FIELDS, i + 1)).otherwise(F.get(plain, i)) for i in range(4)]
    return four, raw


def parse_customer_lines(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Label every line and split the usable ones into four typed fields.

    Input columns: ``batch_date, line_no, line``. Output: ``batch_date, line_no, status,
    customer_id, name, email, phone``; the fields are NULL unless the status is ``ok``.
    ``keep_line`` also keeps the raw text, for quarantining rejected lines.
    """
    return _parse(lines, keep_no_id=False, keep_line=keep_line)


def parse_customer_lines_keep_no_id(lines: DataFrame) -> DataFrame:
    """As :func:`parse_customer_lines` but also keeps the fields of ``no_id`` lines."""
    return _parse(lines, keep_no_id=True)


def _parse(lines: DataFrame, keep_no_id: bool, keep_line: bool = False) -> DataFrame:
    line = F.col("line")
    four, raw = _raw_fields(line)
    fields = lines.select("batch_date", "line_no", "line", four.alias("_four"),
                          *[_field_value(r).alias(n) for r, n in zip(raw, FEED_FIELDS)])
    status = (
        F.when(line == HEADER_LINE, F.lit(STATUS_HEADER))
        .when(line == "", F.lit(STATUS_EMPTY))
        .when(~F.col("_four"), F.lit(STATUS_BAD_FIELDS))
        .when(F.col("customer_id").isNull(), F.lit(STATUS_NO_ID))
        .otherwise(F.lit(STATUS_OK))
    )
    labelled = fields.withColumn("status", status)
    keep = F.col("status").isin(STATUS_OK, STATUS_NO_ID) if keep_no_id else F.col("status") == STATUS_OK
    return labelled.select("batch_date", "line_no", "status",
                           *[F.when(keep, F.col(n)).alias(n) for n in FEED_FIELDS],
                           *(["line"] if keep_line else []))


def read_customer_lines(spark, path: str) -> DataFrame:
    """Read stored feed lines (``batch_date, line_no, line``) from Parquet."""
    return spark.read.schema(CUSTOMER_FEED_LINE).parquet(path)


def scan_customer_csv(spark, path: str, batch_date: str | None = None) -> DataFrame:
    """Read raw headerless CSV day files as lines numbered from 1 within each file.

    ``batch_date`` (``yyyy-MM-dd``) labels all lines; when omitted it is taken from the
    ``yyyymmdd`` right before the file's extension, or at the end of its folder's name.
    """
    from pyspark.sql import Window

    from starload.sources.rentals_json import file_date
    # A large file is read in ranges. Each numbers its own lines, after the lines of the ranges before it.
    text = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("_file"),
                                        F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_pos"))
    earlier = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (text.groupBy("_file", "_start").agg(F.count(F.lit(1)).alias("_n"))
              .select("_file", "_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    own = F.row_number().over(Window.partitionBy("_file", "_start").orderBy("_pos"))
    day = F.to_date(F.lit(batch_date)) if batch_date else file_date(F.col("_file"))
    return (text.withColumn("_own", own).join(ranges, ["_file", "_start"])
            .select(day.alias("batch_date"), (F.col("_before") + F.col("_own")).cast("int").alias("line_no"), F.col("value").alias("line")))


# DuckDB statements stating the parse over the raw ``customer_feed`` table -------------------

def _unquote_sql(f: str) -> str:
    return f"""NULLIF(CASE WHEN {f} LIKE '"%' THEN replace(substr({f}, 2, length({f}) - 2), '""', '"') ELSE {f} END, '')"""


# Every line with its status and its four fields (kept for every status, NULL when empty).
FEED_FIELDS_SQL = f"""
SELECT batch_date, line_no, status, customer_id, name, email, phone FROM (
  SELECT batch_date, line_no,
    CASE WHEN line = '{HEADER_LINE}' THEN 'header' WHEN line = '' THEN 'empty'
         WHEN NOT regexp_full_match(line, '{FOUR_FIELDS}') THEN 'bad_field_count'
         WHEN {_unquote_sql(f"regexp_extract(line, '{FOUR_FIELDS}', 1)")} IS NULL THEN 'no_id' ELSE 'ok' END AS status,
    {_unquote_sql(f"regexp_extract(line, '{FOUR_FIELDS}', 1)")} AS customer_id,
    {_unquote_sql(f"regexp_extract(line, '{FOUR_FIELDS}', 2)")} AS name,
    {_unquote_sql(f"regexp_extract(line, '{FOUR_FIELDS}', 3)")} AS email,
    {_unquote_sql(f"regexp_extract(line, '{FOUR_FIELDS}', 4)")} AS phone
  FROM customer_feed)
"""

CUSTOMER_FEED_PARSE_SQL = f"""
SELECT batch_date, line_no, status,
  CASE WHEN status = 'ok' THEN customer_id END AS customer_id, CASE WHEN status = 'ok' THEN name END AS name,
  CASE WHEN status = 'ok' THEN email END AS email, CASE WHEN status = 'ok' THEN phone END AS phone
FROM ({FEED_FIELDS_SQL})
"""
