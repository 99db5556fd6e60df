"""Jobs that load user and staff data into files and catalog tables. Each job returns the data it wrote."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.skew import join_with_duplicates
from tillworks.plans.table_upkeep import (
    adopt_new_files,
    create_with_locations,
    merge_changes,
    migrate_folder,
)
from tillworks.sources.catalog import ADOPTED_FROM, Layout, Table
from tillworks.sources.files import export, read_dataset, write_folder
from tillworks.sources.keyed_table import KeyedTable
from tillworks.sources.warehouse import Warehouse

USER_LAYOUT = Layout(partition_by=("category", "section"))


def join_export(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Join staff members to their departments on name and export as CSV. Duplicate names fan out in the join."""
    staff_df = read_dataset(spark, data_dir, "staff_members").select("name", "age")
    joined_df = join_with_duplicates(
        staff_df, read_dataset(spark, data_dir, "staff_departments"), ["name"]
    )
    return export(
        joined_df,
        (warehouse or Warehouse.fresh(spark, "staff")).path("staff_by_department"),
        "csv",
    )


def write_parquet_partitioned(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the users as a Parquet dataset partitioned by category and section."""
    output_path = (warehouse or Warehouse.fresh(spark, "user_files")).path("user_files")
    return export(
        read_dataset(spark, data_dir, "user_accounts"),
        output_path,
        "parquet",
        USER_LAYOUT.partition_by,
    )


def table_create_append(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create an empty catalog table with explicit storage locations, then append the users."""
    warehouse = warehouse or Warehouse.fresh(spark, "user_table")
    users_df = read_dataset(spark, data_dir, "user_accounts")
    table = warehouse.table("users")
    create_with_locations(table, users_df.schema, warehouse.path("users_metadata"))
    table.append(users_df)
    return table.read()


def migrate_files_to_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the users as partitioned Parquet, then migrate the files to a catalog table without rewriting them."""
    warehouse = warehouse or Warehouse.fresh(spark, "migration")
    users_df = read_dataset(spark, data_dir, "user_accounts")
    table = warehouse.table("migrated_users", USER_LAYOUT)
    write_folder(users_df, table.location, "parquet", USER_LAYOUT.partition_by)
    migrate_folder(table, users_df.schema, warehouse.path("migrated_users_metadata"))
    return table.read()


def table_adopt_folder(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Import an external directory of changed users into the user table; `origin` identifies each row's source.

    The import runs twice to simulate a rerun. It is idempotent, so each file is added only once.
    """
    warehouse = warehouse or Warehouse.fresh(spark, "adoption")
    users_df = read_dataset(spark, data_dir, "user_accounts")
    table = warehouse.table("all_users", USER_LAYOUT)
    external_path = warehouse.path("changed_users")
    table.overwrite(users_df)
    changes_df = read_dataset(spark, data_dir, "user_changes").where(
        "NOT change_kind <=> 'delete'"
    )
    write_folder(
        changes_df.select(*users_df.columns),
        external_path,
        "parquet",
        USER_LAYOUT.partition_by,
    )
    for _ in range(2):
        adopt_new_files(Table.named(spark, table.name), external_path)
    return table.read().selectExpr(
        *users_df.columns, f"if({ADOPTED_FROM} IS NULL, 'own', 'adopted') AS origin"
    )


def table_merge_changes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the user table, then merge a batch of inserts, updates and deletes into it."""
    table = KeyedTable(
        warehouse or Warehouse.fresh(spark, "merge"), "current_users", ["id"]
    )
    table.load(read_dataset(spark, data_dir, "user_accounts"))
    merge_changes(table, read_dataset(spark, data_dir, "user_changes"))
    return table.read()
