"""Previews, spot checks, ad hoc queries, and synthetic datasets sized to match the real ones."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.inspection import dataset_sizes, profile_columns, query_views
from tillworks.operators.ordering import top_rows
from tillworks.queries.inputs import read_lines
from tillworks.sales.cleaning import clean_lines, list_newest_first, spot_check
from tillworks.sources import synthetic
from tillworks.sources.files import export, export_in_order, read_dataset
from tillworks.sources.literals import lookup_table
from tillworks.sources.warehouse import Warehouse

# Maps each user category to its audience.
AUDIENCES = (
    ("household", "private"),
    ("trade", "business"),
    ("trade/export", "business"),
    (None, "unknown"),
)


def row_count(
    spark: SparkSession,
    data_dir: str,
    datasets: Sequence[str] = ("consumer_identities", "partner_identities"),
) -> DataFrame:
    """Return each dataset's row count and column names, as a check that it loads."""
    return dataset_sizes(
        {name: read_dataset(spark, data_dir, name) for name in datasets}
    )


def column_profile(
    spark: SparkSession, data_dir: str, dataset: str = "invoice_lines"
) -> DataFrame:
    """Return each column's data type and count of non-missing values."""
    return profile_columns(read_dataset(spark, data_dir, dataset))


def sql_over_view(
    spark: SparkSession, data_dir: str, statement: str = "SELECT name, age FROM people"
) -> DataFrame:
    """Run a SQL statement with the staff members exposed as the view `people`."""
    return query_views(
        spark, statement, {"people": read_dataset(spark, data_dir, "staff_members")}
    )


def limit_rows(spark: SparkSession, data_dir: str, count: int = 1000) -> DataFrame:
    """Return up to `count` arbitrary consumer records for a preview or trial run."""
    return read_dataset(spark, data_dir, "consumer_identities").limit(count)


def top_k(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the top `count` invoice lines by quantity."""
    return top_rows(read_lines(spark, data_dir), "quantity", count)


def sort_rows(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Number all clean lines by date descending and export them to files whose names preserve that order."""
    sorted_lines = list_newest_first(clean_lines(read_lines(spark, data_dir)))
    folder = (warehouse or Warehouse.fresh(spark, "sorted")).path("sorted_lines")
    return export_in_order(sorted_lines, folder, "row_position")


def rows_at_positions(
    spark: SparkSession, data_dir: str, positions: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Return the lines at the given positions in `sort_rows` order, without a full sort."""
    return spot_check(clean_lines(read_lines(spark, data_dir)), list(positions))


def from_rows(
    spark: SparkSession, data_dir: str, audiences: Sequence[Sequence] = AUDIENCES
) -> DataFrame:
    """Inner-join users to a literal lookup table on category to add their audience."""
    lookup = lookup_table(spark, audiences, "category string, audience string")
    users = read_dataset(spark, data_dir, "user_accounts")
    return users.join(lookup, "category").select("id", "category", "audience")


def range_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one sequential integer per invoice line, along with its value multiplied by 10."""
    return synthetic.integer_sequence(spark, read_lines(spark, data_dir).count())


def generate_users(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Generate uniform and skewed variants of synthetic users, each the size of the real dataset."""
    num_users = read_dataset(spark, data_dir, "user_accounts").count()
    variants = (
        synthetic.synthetic_users(spark, num_users, variant, seed).selectExpr(
            f"'{variant}' AS variant", "*"
        )
        for variant in synthetic.USER_VARIANTS
    )
    return reduce(DataFrame.union, variants)


def generate_identities(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    seed: int = 0,
) -> DataFrame:
    """Generate as many synthetic identities as consumer records and write them as Parquet input for matching."""
    num_consumers = read_dataset(spark, data_dir, "consumer_identities").count()
    folder = (warehouse or Warehouse.fresh(spark, "synthetic")).path(
        "synthetic_identities"
    )
    return export(
        synthetic.synthetic_identities(spark, num_consumers, seed), folder, "parquet"
    )
