"""Tests for output layouts, reruns and restarts of the sales batch, incremental loads and validation."""

import gzip
import json
import re
from datetime import date, datetime

import pytest

from tests.awkward_data import HEADER
from tests.support import row_multiset
from tillworks.plans.invoice_intake import quarantine_invalid_lines, verify_line_counts
from tillworks.sources.catalog import Table
from tillworks.sources.literals import literal_table

FIRST_FILE = [
    "1,A,RED CUP,2,2024-01-05 08:00:00,1.5,7,Arn",
    "1,A,RED CUP,2,2024-01-05 08:00:00,1.5,7,Arn",
    "2,B,MUG,3,2024-01-06 09:00:00,N/A,,Fen/Arn",
    "C3,B,MUG,-1,1/6/2024 9:00,2,7,",
]
FIRST_DAILY_TOTALS = [
    (date(2024, 1, 5), 4, 6.0),
    (date(2024, 1, 6), 3, None),
    (None, -1, -2.0),
]
# A late-arriving line, a line for a new date and another line with no date.
SECOND_FILE = [
    "4,A,CUP,1,2024-01-06 10:00:00,4,8,Arn",
    "5,A,CUP,5,2024-01-07 10:00:00,1,8,Arn",
    "6,A,CUP,3,,1,8,Arn",
]
ALL_DAILY_TOTALS = [
    (date(2024, 1, 5), 4, 6.0),
    (date(2024, 1, 6), 4, 4.0),
    (date(2024, 1, 7), 5, 5.0),
    (None, 2, 1.0),
]


def write_csv_file(input_dir, file_name, lines):
    (input_dir / file_name).write_text("\n".join([HEADER, *lines]) + "\n")


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    write_csv_file(input_dir, "first.csv", FIRST_FILE)
    return input_dir


def test_validation_writes_typed_valid_rows_and_detects_missing_lines(spark, warehouse):
    raw_lines = [HEADER, FIRST_FILE[0], "", FIRST_FILE[3], "1,A"]
    rows = [("a.csv", line_no, text) for line_no, text in enumerate(raw_lines, start=1)]
    lines_df = literal_table(spark, rows, ["file_name", "line_no", "line_text"])
    quarantined_df = quarantine_invalid_lines(lines_df, warehouse)
    accepted_df = spark.read.parquet(warehouse.path("accepted"))
    assert row_multiset(quarantined_df.select("line_no", "faults")) == {
        (4, "invoiceno,invoicedate"): 1,
        (5, "field_count"): 1,
    }
    assert row_multiset(accepted_df) == {
        (
            "a.csv",
            2,
            1,
            "A",
            "RED CUP",
            2,
            datetime(2024, 1, 5, 8),
            "1.5",
            7.0,
            "Arn",
        ): 1
    }
    with pytest.raises(RuntimeError, match="a.csv"):
        verify_line_counts(lines_df, accepted_df, quarantined_df.limit(1))
