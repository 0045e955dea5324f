"""Add columns computed from a text column in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def bound_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let Spark send Python workers at most ``rows`` rows at once in this session.

    Spark's default of 10,000 suits numbers; with long texts it fills a worker's memory.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, str(rows))


def pieces(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece has about ``size`` bytes of text, or one longer text."""
    lengths = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    piece = (np.cumsum(lengths, dtype=np.int64) - lengths) // size
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def with_text_columns(df: DataFrame, column: str, schema: str, start: Callable[[], Callable], size: int = 2_000_000) -> DataFrame:
    """Append the columns of ``schema`` to ``df``.

    ``start()`` is called once per task. What it returns gets a list of texts (with nulls) and gives
    one list of values per new column. All columns of ``df`` are carried along; the new names must be free.
    """
    bound_batches(df.sparkSession)
    added = T.StructType.fromDDL(schema)
    kinds = {"string": pa.string(), "binary": pa.binary(), "double": pa.float64(), "bigint": pa.int64(), "boolean": pa.bool_()}
    types = [kinds[f.dataType.simpleString()] for f in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            names = [*batch.schema.names, *added.names]
            for piece in pieces(batch, column, size):
                values = work(piece.column(column).to_pylist())
                yield pa.RecordBatch.from_arrays([*piece.columns, *map(pa.array, values, types)], names)

    return df.mapInArrow(run, T.StructType([*df.schema, *added]))
