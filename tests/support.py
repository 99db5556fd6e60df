"""Helpers for comparing results and building small test inputs."""

import os
from collections import Counter
from collections.abc import Callable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.invoice_fields import INVOICE_COLUMNS, INVOICE_SCHEMA
from tillworks.sources.literals import literal_table


def data_folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet dataset in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the SQL result, comparing doubles to 12 significant digits."""
    connection = connect_duckdb(data_dir)
    connection.register("actual", actual_df.toArrow())
    connection.execute(f"CREATE TABLE expected AS {sql}")
    actual_schema, expected_schema = (
        [row[:2] for row in connection.execute(f"DESCRIBE {name}").fetchall()]
        for name in ("actual", "expected")
    )
    assert (
        actual_schema == expected_schema
    ), f"the columns are {actual_schema}, not {expected_schema}"
    columns = ", ".join(
        f"printf('%.11e', \"{name}\" + 0)" if dtype == "DOUBLE" else f'"{name}"'
        for name, dtype in actual_schema
    )
    unexpected, missing = (
        connection.execute(
            f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right}"
        ).fetchall()
        for left, right in (("actual", "expected"), ("expected", "actual"))
    )
    assert (
        not unexpected and not missing
    ), f"on {data_dir}: {len(unexpected)} surplus rows like {unexpected[:3]}, {len(missing)} missing like {missing[:3]}"


def row_multiset(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def largest_task_share(df: DataFrame, expected_rows: int) -> float:
    """Check the total row count and return the fraction of rows in the largest partition."""
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == expected_rows
    return max(partition_sizes) / expected_rows


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return connect_duckdb(data_dir).execute(sql).fetchall()


def invoice_lines(spark: SparkSession, *lines: dict) -> DataFrame:
    """Build a DataFrame of invoice lines, with omitted fields set to null."""
    return literal_table(
        spark,
        [[line.get(name) for name in INVOICE_COLUMNS] for line in lines],
        INVOICE_SCHEMA,
    )


def list_data_files(location: str) -> dict[str, int]:
    """Map the relative path of each data file under a local directory to its modification time."""
    root = Path(location.removeprefix("file:"))
    return {
        str(path.relative_to(root)): path.stat().st_mtime_ns
        for path in root.rglob("part-*")
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


class Outage(Exception):
    """A failure injected by a test."""


def fail_on_call(
    monkeypatch,
    target,
    method_name: str,
    when: Callable[..., bool],
    after: bool = False,
) -> None:
    """Patch a method to raise `Outage` once, before or after it runs, on the first call matching `when`."""
    original = getattr(target, method_name)

    def failing_wrapper(*args, **kwargs):
        if not when(*args):
            return original(*args, **kwargs)
        monkeypatch.setattr(target, method_name, original)
        if after:
            original(*args, **kwargs)
        raise Outage

    monkeypatch.setattr(target, method_name, failing_wrapper)
