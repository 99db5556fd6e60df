"""Validation of incoming CSV lines, with invalid lines routed to quarantine."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.invoice_fields import INVOICE_COLUMNS
from tillworks.sales.validation import validate_lines, is_skipped
from tillworks.session import run_concurrently
from tillworks.sources.files import export
from tillworks.sources.warehouse import Warehouse


def quarantine_invalid_lines(raw_lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write parsed valid lines to `accepted` and raw invalid lines to `quarantine`; return the quarantined lines.

    `raw_lines` has the columns file_name, line_no and line_text.
    """
    validated = validate_lines(raw_lines)
    is_valid = F.col("faults") == ""
    valid_lines = validated.where(is_valid).select(
        "file_name", "line_no", *INVOICE_COLUMNS
    )
    invalid_lines = validated.where(~is_valid).select(
        "file_name", "line_no", "line_text", "faults"
    )
    accepted, quarantined = run_concurrently(
        warehouse.spark,
        lambda: export(valid_lines, warehouse.path("accepted"), "parquet"),
        lambda: export(invalid_lines, warehouse.path("quarantine"), "parquet"),
    )
    verify_line_counts(raw_lines, accepted, quarantined)
    return quarantined


def verify_line_counts(
    raw_lines: DataFrame, accepted: DataFrame, quarantined: DataFrame
) -> None:
    """Raise if any file's skipped, accepted and quarantined line counts do not sum to its input line count."""
    deltas = [
        raw_lines.select(
            "file_name", (1 - is_skipped().cast("int")).alias("unaccounted")
        ),
        accepted.select("file_name", F.lit(-1)),
        quarantined.select("file_name", F.lit(-1)),
    ]
    count_diffs = (
        reduce(DataFrame.union, deltas)
        .groupBy("file_name")
        .agg(F.sum("unaccounted").alias("lines"))
    )
    mismatches = count_diffs.where(F.col("lines") != 0).take(5)
    if mismatches:
        raise RuntimeError(f"lines unaccounted for, by file: {dict(mismatches)}")
