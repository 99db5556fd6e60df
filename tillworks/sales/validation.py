"""Validation of raw CSV lines, run before cleaning masks data quality errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import prevent_inlining
from tillworks.functions.invoice_fields import (
    INVOICE_COLUMNS,
    TEXT_SCHEMA,
    parse_typed_fields,
)
from tillworks.functions.money import parse_price


def is_skipped() -> Column:
    """Return a predicate that matches the header and blank lines."""
    return (F.col("line_no") == 1) | F.col("line_text").rlike(r"\A\s*\z")


def validate_lines(raw_df: DataFrame) -> DataFrame:
    """Parse CSV lines into typed fields and a `faults` column, skipping the header and blank lines.

    `faults` is 'field_count' if a line does not have exactly eight fields. Otherwise it lists the fields
    that failed type conversion, and is empty for a valid line.
    """
    parsed = F.from_csv(
        "line_text",
        f"{TEXT_SCHEMA}, uneven string",
        {"columnNameOfCorruptRecord": "uneven"},
    )
    parsed_df = (
        raw_df.where(~is_skipped())
        .withColumn("field", prevent_inlining(parsed))
        .select("*", "field.*")
    )
    typed_columns = parse_typed_fields()
    columns_to_check = {**typed_columns, "unitprice": parse_price()}
    type_errors = (
        F.when(F.col(name).isNotNull() & columns_to_check[name].isNull(), name)
        for name in INVOICE_COLUMNS
        if name in columns_to_check
    )
    errors = F.when(F.col("uneven").isNotNull(), "field_count").otherwise(
        F.concat_ws(",", *type_errors)
    )
    return parsed_df.withColumns({**typed_columns, "faults": errors}).drop(
        "field", "uneven"
    )
