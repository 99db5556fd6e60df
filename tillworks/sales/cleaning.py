"""Invoice line cleaning and simple projections of the cleaned data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tillworks.functions.dates import DAY_COLUMNS, extract_date_parts
from tillworks.functions.invoice_fields import INVOICE_COLUMNS, INVOICE_SCHEMA
from tillworks.operators.ordering import get_rows_at_positions, with_positions

# Placeholder that replaces null strings during cleaning.
MISSING_TEXT = "NOVALUE"
CLEAN_SCHEMA = ", ".join([INVOICE_SCHEMA, *(f"{name} int" for name in DAY_COLUMNS)])
FEATURE_COLUMNS = (
    "invoiceno",
    "stockcode",
    "quantity",
    "unitprice",
    "customerid",
    "country",
)

_LISTING_COLUMNS = ("invoiceno", "stockcode", *DAY_COLUMNS)


def fill_missing(
    df: DataFrame, numeric_default: float = 0, string_default: str = MISSING_TEXT
) -> DataFrame:
    """Fill numeric nulls and NaNs with `numeric_default`, and null strings with `string_default`."""
    fill_values = {
        field.name: (
            string_default
            if isinstance(field.dataType, StringType)
            else numeric_default
        )
        for field in df.schema
        if isinstance(field.dataType, StringType | NumericType)
    }
    return df.fillna(fill_values)


def clean_lines(lines_df: DataFrame) -> DataFrame:
    """Select the eight invoice columns, fill missing numbers and strings, and add nullable date part columns."""
    return fill_missing(lines_df.select(*INVOICE_COLUMNS)).withColumns(
        extract_date_parts("invoicedate")
    )


def features(clean_df: DataFrame) -> DataFrame:
    """Select the feature columns used for downstream modelling."""
    return clean_df.select(*FEATURE_COLUMNS)


def country() -> Column:
    """Return the country with nulls replaced by `MISSING_TEXT`, so raw and cleaned lines report the same value."""
    return F.coalesce("country", F.lit(MISSING_TEXT)).alias("country")


def invoice_date() -> Column:
    """Convert the invoice timestamp to a date."""
    return F.to_date("invoicedate").alias("invoice_date")


def list_newest_first(clean_df: DataFrame) -> DataFrame:
    """Assign row numbers to cleaned lines, ordered by date descending (nulls last), then invoice and product."""
    return with_positions(*_prepare_listing(clean_df)).select(
        "row_position", *_LISTING_COLUMNS
    )


def spot_check(clean_df: DataFrame, positions: list[int]) -> DataFrame:
    """Return the rows at the given positions in the `list_newest_first` ordering."""
    return get_rows_at_positions(*_prepare_listing(clean_df), positions).select(
        "row_position", *_LISTING_COLUMNS
    )


def _prepare_listing(clean_df: DataFrame) -> tuple[DataFrame, list[Column | str]]:
    """Return the listing projection and its sort keys.

    Input position breaks ties, so a sort can split duplicate rows across partitions.
    """
    listing_df = clean_df.select(
        *_LISTING_COLUMNS, F.monotonically_increasing_id().alias("_place")
    )
    return listing_df, [
        *map(F.desc_nulls_last, DAY_COLUMNS),
        "invoiceno",
        "stockcode",
        "_place",
    ]
