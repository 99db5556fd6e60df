"""Helpers for building small DataFrames from Python values."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_ROWS = 100_000


def literal_table(
    spark: SparkSession,
    rows: Sequence[Sequence],
    schema: StructType | str | Sequence[str] | None = None,
) -> DataFrame:
    """Create a DataFrame from literal rows, using a schema, column names or the fields of named `Row`s.

    Unnamed columns default to _1, _2 and so on. Rows are passed through Arrow so Spark has size statistics.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if isinstance(schema, StructType):
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )
    if not rows:
        raise ValueError("column types cannot be inferred without rows; pass a schema")
    return spark.createDataFrame(
        pa.Table.from_pylist([_row_to_dict(row, schema) for row in rows])
    )


def lookup_table(
    spark: SparkSession,
    rows: Sequence[Sequence],
    schema: StructType | str | Sequence[str] | None = None,
) -> DataFrame:
    """Create a `literal_table`, adding a broadcast hint unless it exceeds `MAX_BROADCAST_ROWS`."""
    df = literal_table(spark, rows, schema)
    return df.hint("broadcast") if len(rows) <= MAX_BROADCAST_ROWS else df


def _row_to_dict(row: Sequence, column_names: Sequence[str] | None) -> dict:
    if column_names is None and isinstance(row, Row):
        return row.asDict()
    return dict(
        zip(column_names or [f"_{i + 1}" for i in range(len(row))], row, strict=True)
    )
