"""Price parsing and aggregation. Amounts are summed as decimals, so totals do not depend on partitioning.

Totals are stored in a money struct (oversized, exact). `exact` sums the prices that fit the decimal type, and
`oversized` sums the rare finite prices that overflow it as doubles. These structs sort by value, and
`money_to_double` converts one to a single number.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName

# The widest decimal that keeps all six decimal places when multiplied by a 32-bit quantity.
PRICE_TYPE = "decimal(27,6)"
NUMBER_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def is_valid_price(price: ColumnOrName = "unitprice") -> Column:
    """Check for a finite number in ASCII digits, optionally padded with spaces. '2,50' and '$2' are invalid."""
    return F.regexp_like(price, F.lit(rf"\A *{NUMBER_PATTERN} *\z")) & (
        F.abs(_as_double(price)) < float("inf")
    )


def parse_price(price: ColumnOrName = "unitprice") -> Column:
    """Parse a price string as a decimal. Return null if it is invalid, or 0 if it overflows `PRICE_TYPE`."""
    return F.when(is_valid_price(price), F.coalesce(_as_decimal(price), F.lit(0)))


def total_price(unit_price: ColumnOrName = "unitprice") -> Column:
    """Sum unit prices into a money struct, ignoring quantity."""
    return _sum_prices(unit_price, F.lit(1))


def total_amount(
    unit_price: ColumnOrName = "unitprice", quantity: ColumnOrName = "quantity"
) -> Column:
    """Sum price times quantity into a money struct, treating a null quantity as 0."""
    return _sum_prices(unit_price, F.coalesce(quantity, F.lit(0)))


def total_money(col_name: str, window: WindowSpec | None = None) -> Column:
    """Sum a money struct column, either as a group aggregate or over `window`."""
    sums = {field: F.sum(f"{col_name}.{field}") for field in ("oversized", "exact")}
    return F.struct(
        *(
            (total.over(window) if window else total).alias(field)
            for field, total in sums.items()
        )
    )


def money_to_double(money: Column) -> Column:
    """Convert a money struct to a double, or null if none of its lines had a valid price."""
    return money["exact"].cast("double") + money["oversized"]


def money_or_zero(money: Column) -> Column:
    """Default a money struct to 0 if none of its lines had a valid price."""
    return money.withField("exact", F.coalesce(money["exact"], F.lit(0)))


def total_items(quantity: ColumnOrName = "quantity") -> Column:
    """Sum quantities to get the number of units, net of returns."""
    return F.coalesce(F.sum(quantity), F.lit(0))


def _sum_prices(price: ColumnOrName, factor: Column) -> Column:
    oversized = F.when(
        _as_decimal(price).isNull() & is_valid_price(price), _as_double(price) * factor
    ).otherwise(0.0)
    return F.struct(
        F.sum(oversized).alias("oversized"),
        F.sum(parse_price(price) * factor).alias("exact"),
    )


def _as_decimal(text: ColumnOrName) -> Column:
    return F.trim(text).try_cast(PRICE_TYPE)


def _as_double(text: ColumnOrName) -> Column:
    return F.trim(text).try_cast("double")
