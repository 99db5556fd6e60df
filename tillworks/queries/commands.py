"""Jobs that run through the CLI, as a scheduler would invoke it."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.cli import execute
from tillworks.plans.sales_outputs import clean_table
from tillworks.queries.inputs import read_lines
from tillworks.queries.sales_etl_sql import CLEAN_LINES
from tillworks.sales.cleaning import clean_lines
from tillworks.sources.warehouse import Warehouse

BULK_PURCHASES = """
SELECT country, invoiceyear, invoicemonth, count(*) AS line_count,
    count(DISTINCT nullif(customerid, 0)) AS customer_count, cast(sum(quantity) AS bigint) AS items_sold
FROM clean_sales WHERE quantity >= :min_quantity
GROUP BY country, invoiceyear, invoicemonth
"""

# DuckDB reference query used by the tests.
PURCHASES_OF_24_OR_MORE = f"WITH clean_sales AS ({CLEAN_LINES}) {BULK_PURCHASES.replace(':min_quantity', '24')}"


def warehouse_sql_command(
    spark: SparkSession, data_dir: str, min_quantity: int = 24
) -> DataFrame:
    """Write the clean sales table, then query bulk purchases per country and month with the `sql` command."""
    warehouse = Warehouse.fresh(spark, "ad_hoc")
    clean_table(warehouse).overwrite(clean_lines(read_lines(spark, data_dir)))
    # Use a separate namespace so the command has to discover the table from its files.
    warehouse_args = [
        "--warehouse",
        warehouse.root,
        "--namespace",
        f"{warehouse.namespace}_reader",
    ]
    return execute(
        spark,
        [
            "sql",
            BULK_PURCHASES,
            *warehouse_args,
            "--param",
            f"min_quantity={min_quantity}",
        ],
    )
