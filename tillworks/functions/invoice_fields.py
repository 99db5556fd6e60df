"""Schema and parsing rules for the eight fields of an invoice line.

Loading and validation share these rules, so validation flags exactly the values that loading would convert to null.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.dates import parse_timestamp
from tillworks.functions.money import NUMBER_PATTERN

# Columns in file order. The price is kept as a raw string and parsed by `money.parse_price`.
INVOICE_COLUMNS = {
    "invoiceno": "bigint",
    "stockcode": "string",
    "description": "string",
    "quantity": "int",
    "invoicedate": "timestamp_ntz",
    "unitprice": "string",
    "customerid": "double",
    "country": "string",
}
INVOICE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in INVOICE_COLUMNS.items()
)
TEXT_SCHEMA = ", ".join(f"{name} string" for name in INVOICE_COLUMNS)

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_OR_NAN_PATTERN = rf"\A *(?:{NUMBER_PATTERN}|NaN) *\z"


def parse_typed_fields(timestamp_formats: Sequence[str] = ()) -> dict[str, Column]:
    """Map each non-string field to an expression that parses its raw string column. Invalid values become null."""
    return {
        "invoiceno": _cast_if_matches("invoiceno", _INTEGER_PATTERN),
        "quantity": _cast_if_matches("quantity", _INTEGER_PATTERN),
        "invoicedate": parse_timestamp(F.col("invoicedate"), timestamp_formats),
        "customerid": _cast_if_matches("customerid", _NUMBER_OR_NAN_PATTERN),
    }


def has_customer() -> Column:
    """Return true for lines with a known customer. Guests have a null or NaN ID, which cleaning replaces with 0."""
    return (F.col("customerid") != 0) & ~F.isnan("customerid")


def has_invoice() -> Column:
    """Return true for lines with an invoice number. Credit notes have a null number, which cleaning replaces with 0."""
    return F.col("invoiceno") != 0


def has_timestamp() -> Column:
    """Return true for lines with a timestamp."""
    return F.col("invoicedate").isNotNull()


def is_sale() -> Column:
    """Return true for lines with a positive quantity, which excludes returns and write-offs."""
    return F.col("quantity") > 0


def _cast_if_matches(col_name: str, pattern: str) -> Column:
    text = F.col(col_name)
    return F.when(text.rlike(pattern), text.try_cast(INVOICE_COLUMNS[col_name]))
