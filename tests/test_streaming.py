"""Tests that streaming jobs match batch results regardless of micro-batch boundaries and restarts."""

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_matches_sql, row_multiset, fail_on_call, invoice_lines
from tillworks.queries import identity_sql, sales_etl_sql, tables_sql
from tillworks.queries.inputs import read_lines, read_parties
from tillworks.sales.reports import daily_totals
from tillworks.sources.files import read_dataset
from tillworks.sources.keyed_table import KeyedTable
from tillworks.streaming import sales
from tillworks.streaming.changes import TableChanges
from tillworks.streaming.identity import PartnerMatches
from tillworks.streaming.job import stream_parquet


def ingest_batch(job, df):
    input_dir = job.warehouse.path("inbox")
    if not df.isEmpty():
        df.coalesce(1).write.parquet(input_dir, mode="append")
    job.catch_up(stream_parquet(job.spark, input_dir, df.schema, files_per_batch=1))


@pytest.fixture
def feed(monkeypatch):
    """Return a helper that runs two micro-batches, failing the second after its sink write and retrying it.

    Catalog entries are dropped before the retry to simulate a process restart without a metastore.
    """

    def run_with_retry(job, df, *sink):
        ingest_batch(job, df.where("pmod(hash(_metadata.row_index), 2) = 0"))
        fail_on_call(monkeypatch, *sink, when=lambda *_: True, after=True)
        with pytest.raises(StreamingQueryException, match="Outage"):
            ingest_batch(job, df.where("pmod(hash(_metadata.row_index), 2) = 1"))
        for name in ("daily_totals", "users"):
            job.spark.sql(f"DROP VIEW IF EXISTS {job.warehouse.table(name).name}")
        ingest_batch(job, df.limit(0))
        return job.result()

    return run_with_retry


def test_daily_totals(spark, awkward_data, warehouse, feed):
    result_df = feed(
        sales.DailyTotals(warehouse),
        read_lines(spark, awkward_data),
        KeyedTable,
        "upsert",
    )
    assert_matches_sql(result_df, sales_etl_sql.DAILY_SALES, awkward_data)


def test_partner_matches(spark, awkward_data, warehouse, feed):
    consumers_df, partners_df = read_parties(spark, awkward_data)
    result_df = feed(
        PartnerMatches(warehouse, consumers_df),
        partners_df,
        PartnerMatches,
        "_take_batch",
    )
    assert_matches_sql(result_df, identity_sql.ALL_MATCHES, awkward_data)


def test_table_changes_out_of_order(spark, awkward_data, warehouse, feed):
    users_table = KeyedTable(warehouse, "users", ["id"])
    users_table.load(read_dataset(spark, awkward_data, "user_accounts"))
    changes_df = read_dataset(spark, awkward_data, "user_changes")
    result_df = feed(
        TableChanges(warehouse, users_table), changes_df, KeyedTable, "upsert"
    )
    assert_matches_sql(result_df, tables_sql.MERGED_USERS, awkward_data)


def test_running_query_processes_new_files_and_preserves_session_config(
    spark, warehouse
):
    line_df = invoice_lines(spark, {"quantity": 2})
    input_dir = warehouse.path("inbox")
    line_df.write.parquet(input_dir)
    original_conf = spark.conf.getAll
    job = sales.DailyTotals(warehouse)
    query = job.start(
        stream_parquet(spark, input_dir, line_df.schema, files_per_batch=10),
        every="1 second",
    )
    try:
        assert spark.conf.getAll == original_conf
        query.processAllAvailable()
        line_df.write.parquet(input_dir, mode="append")
        query.processAllAvailable()
    finally:
        query.stop()
    assert row_multiset(job.result()) == {(None, 4, None): 1}


def test_deduplicates_across_restarts_and_keeps_near_duplicates(spark, warehouse):
    timestamp = datetime(2024, 3, 10, 2, 30)
    rows = [
        {},
        {"customerid": float("nan")},
        {"customerid": 0.0},
        {"invoicedate": timestamp},
        {"unitprice": "2.5"},
    ]
    near_duplicates = [
        {"stockcode": ""},
        {"stockcode": "null"},
        {"description": ""},
        {"unitprice": " 2.5 "},
    ]
    near_duplicates += [
        {"invoicedate": timestamp + delta}
        for delta in (timedelta(microseconds=1), timedelta(hours=1))
    ]
    job = sales.DistinctLines(warehouse)
    ingest_batch(job, invoice_lines(spark, *rows, *rows))
    ingest_batch(
        job,
        invoice_lines(
            spark,
            *rows,
            {"customerid": -0.0},
            {"customerid": -float("nan")},
            *near_duplicates,
        ),
    )
    assert sorted(map(repr, job.result().collect())) == sorted(
        map(repr, invoice_lines(spark, *rows, *near_duplicates).collect())
    )


def test_largest_purchase_breaks_ties_by_earliest_date_regardless_of_arrival_order(
    spark, warehouse
):
    def make_lines(*rows):
        columns = ("customerid", "quantity", "invoicedate")
        return invoice_lines(
            spark, *(dict(zip(columns, row, strict=True)) for row in rows)
        )

    early = datetime(2024, 1, 1)
    late = datetime(2024, 2, 1)
    job = sales.LargestPurchases(warehouse)
    ingest_batch(
        job,
        make_lines(
            (1.0, 9, late),
            (1.0, 9, None),
            (2.0, -4, early),
            (3.0, -(2**31), late),
            (0.0, 99, late),
        ),
    )
    ingest_batch(
        job, make_lines((1.0, 9, early), (2.0, None, None), (float("nan"), 99, late))
    )
    assert row_multiset(job.result()) == Counter(
        [(1.0, 3, 9, early), (2.0, 2, 0, None), (3.0, 1, -(2**31), late)]
    )
