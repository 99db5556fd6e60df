"""Tests for table creation, migration, merging and compaction, including recovery from partial failures."""

from collections import Counter
from datetime import datetime
from itertools import count
from unittest.mock import MagicMock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from tests.support import (
    Outage,
    assert_matches_sql,
    row_multiset,
    list_data_files,
    fail_on_call,
)
from tillworks.plans.table_upkeep import (
    adopt_new_files,
    compact,
    create_with_locations,
    merge_changes,
    migrate_folder,
)
from tillworks.plans.version_history import VersionHistory
from tillworks.queries import tables_sql
from tillworks.queries.tables import USER_LAYOUT
from tillworks.sources import catalog
from tillworks.sources.catalog import Layout, Table
from tillworks.sources.files import read_dataset, write_folder
from tillworks.sources.filesystem import CommitLog, size_in_bytes
from tillworks.sources.iceberg import IcebergTable
from tillworks.sources.keyed_table import KeyedTable
from tillworks.sources.literals import literal_table


@pytest.fixture
def users(spark, awkward_data):
    return read_dataset(spark, awkward_data, "user_accounts").replace(
        "", None, list(USER_LAYOUT.partition_by)
    )


def append_user_files(users, table):
    write_folder(
        users, table.location, "parquet", USER_LAYOUT.partition_by, mode="append"
    )


def fail_on_nth_call(monkeypatch, target, method_name, n):
    call_counter = count(1)
    fail_on_call(monkeypatch, target, method_name, lambda *_: next(call_counter) == n)


def make_users(spark, *ids, section="b"):
    rows = [(user_id, "a", section) for user_id in ids]
    return literal_table(spark, rows, "id bigint, category string, section string")


def collect_ids(df):
    return sorted(row.id for row in df.collect())


def test_new_table_is_empty_appends_by_name_and_cannot_be_recreated(warehouse, users):
    table = warehouse.table("users")
    create_with_locations(table, users.schema, warehouse.path("it's metadata"))
    assert table.read().isEmpty()
    table.append(users.where("id < 20"))
    table.append(users.where("id >= 20").select(*reversed(users.columns)))
    with pytest.raises(AnalysisException, match="column number"):
        table.append(users.withColumn("nickname", users.name))
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        create_with_locations(table, users.schema, warehouse.path("metadata"))

    assert row_multiset(table.read()) == row_multiset(users)
    assert table.properties()["write.metadata.path"] == warehouse.path("it's metadata")
    assert len(list_data_files(table.properties()["write.data.path"])) == len(
        table.read().inputFiles()
    )


def test_migration_replaces_existing_table_and_file_registration_is_idempotent(
    spark, warehouse, users
):
    table = warehouse.table("users", USER_LAYOUT)
    Table(spark, table.name, warehouse.path("earlier")).overwrite(spark.range(3))
    append_user_files(users.where("id < 10"), table)
    migrate_folder(table, users.schema, warehouse.path("metadata"))
    assert row_multiset(table.read()) == row_multiset(users.where("id < 10"))

    append_user_files(users.where("id >= 10"), table)
    files = list_data_files(table.location)
    for _ in range(2):
        adopt_new_files(table)
        assert row_multiset(table.read()) == row_multiset(users)
    assert list_data_files(table.location) == files


def test_migration_rejects_managed_table_at_same_location(warehouse, users):
    table = warehouse.table("users", USER_LAYOUT)
    users.write.partitionBy(*USER_LAYOUT.partition_by).saveAsTable(table.name)
    with pytest.raises(ValueError, match="would delete"):
        migrate_folder(table, users.schema, warehouse.path("metadata"))
    assert row_multiset(table.read()) == row_multiset(users)


@pytest.mark.parametrize(
    "stop",
    [(CommitLog, "record", 1), (catalog, "move", 2), (Table, "_point", 2)],
    ids=["unplanned", "moving", "moved"],
)
def test_compaction_preserves_rows_on_failure_and_skips_single_file_partitions(
    warehouse, users, monkeypatch, stop
):
    table = warehouse.table("users", USER_LAYOUT)
    table.create(users.schema)
    for batch_id in range(4):
        table.append(users.where(f"id % 4 = {batch_id}"))
    files = set(table.read().inputFiles())
    files_per_partition = Counter(file.rpartition("/")[0] for file in files)
    single_files = {
        file for file in files if files_per_partition[file.rpartition("/")[0]] == 1
    }

    fail_on_nth_call(monkeypatch, *stop)
    with pytest.raises(Outage):
        compact(table)
    assert row_multiset(table.read()) == row_multiset(users)

    report = compact(table).collect()
    assert row_multiset(table.read()) == row_multiset(users)
    assert {row[:2]: row.row_count for row in report} == row_multiset(
        users.select(*USER_LAYOUT.partition_by)
    )
    assert (
        {row.files_after for row in report} == {1} < set(files_per_partition.values())
    )
    assert single_files and single_files == files & set(table.read().inputFiles())
    assert sum("/replaced/" in file for file in table.unused_files()) == len(
        files - single_files
    )
    assert len(users.sparkSession.read.parquet(table.location).inputFiles()) == len(
        report
    )


def test_compaction_splits_large_partition_of_identical_rows(spark, warehouse):
    table = warehouse.table("users", USER_LAYOUT)
    df = spark.range(1200, numPartitions=12).selectExpr(
        "1 AS id", "'a' AS category", "'b' AS section"
    )
    df.write.parquet(table.location, partitionBy=USER_LAYOUT.partition_by)
    migrate_folder(table, df.schema, warehouse.path("metadata"))
    (report,) = compact(table, target_bytes=1200).collect()
    assert report.row_count == 1200
    assert 1 < report.files_after < report.files_before == 12


def test_compacted_appended_and_landed_files_share_table_location(spark, warehouse):
    table = warehouse.table("users", USER_LAYOUT)
    schema = make_users(spark).schema
    for user_id in range(4):
        append_user_files(make_users(spark, user_id), table)
    migrate_folder(table, schema, warehouse.path("metadata"))
    compact(table)
    table.append(make_users(spark, 10))
    append_user_files(make_users(spark, 20), table)
    append_user_files(make_users(spark, 30, section="new"), table)
    assert set(collect_ids(spark.read.parquet(*table.unused_files()))) == {0, 1, 2, 3}

    for step in (
        adopt_new_files,
        adopt_new_files,
        lambda table: migrate_folder(table, schema, "elsewhere"),
    ):
        step(table)
        assert (
            collect_ids(table.read())
            == collect_ids(spark.read.parquet(table.location))
            == [0, 1, 2, 3, 10, 20, 30]
        )
        assert len(table.read().inputFiles()) == 4


def test_append_completes_interrupted_compaction_first(spark, warehouse, monkeypatch):
    table = warehouse.table("users", USER_LAYOUT)
    table.overwrite(make_users(spark, 0))
    table.append(make_users(spark, 1))
    fail_on_nth_call(monkeypatch, catalog, "move", 2)
    with pytest.raises(Outage):
        compact(table)
    assert table.unused_files() == []
    table.append(make_users(spark, 2))
    assert (
        collect_ids(table.read())
        == collect_ids(spark.read.parquet(table.location))
        == [0, 1, 2]
    )


@pytest.mark.parametrize("layout", [USER_LAYOUT, Layout()], ids=["partitioned", "flat"])
def test_external_folder_stays_registered_after_append_compaction_and_catalog_loss(
    spark, warehouse, layout
):
    table = warehouse.table("users", layout)
    external_dir = warehouse.path("it's outside")
    create_with_locations(table, make_users(spark).schema, "somewhere")
    table.append(make_users(spark, 0))
    external_df = make_users(spark, 0, 5).union(make_users(spark, 6, section=None))
    write_folder(external_df, external_dir, "parquet", layout.partition_by)
    files = list_data_files(external_dir)
    adopt_new_files(table, external_dir)
    table.append(make_users(spark, 1).union(make_users(spark, 2, section="c")))
    if layout.partition_by:
        assert {row.files_after for row in compact(table).collect()} == {1}
    with pytest.raises(ValueError, match="overlaps"):
        adopt_new_files(table, warehouse.path())

    spark.sql(f"DROP TABLE {table.name}")
    warehouse.restore_tables()
    adopt_new_files(Table.named(spark, table.name), external_dir)
    assert collect_ids(table.read()) == [0, 0, 1, 2, 5, 6] and collect_ids(
        table.own_rows()
    ) == [0, 1, 2]
    assert (
        list_data_files(external_dir) == files
        and table.properties()["write.metadata.path"] == "somewhere"
    )


@pytest.mark.parametrize(
    ("data_type", "folder", "value"), [("int", "01", 1), ("boolean", "true", True)]
)
def test_non_string_partitions_are_registered_and_compacted(
    spark, warehouse, data_type, folder, value
):
    table = warehouse.table("events", Layout(partition_by=("part",)))
    spark.range(2, numPartitions=2).write.parquet(f"{table.location}/part={folder}")
    migrate_folder(
        table,
        StructType.fromDDL(f"id bigint, part {data_type}"),
        warehouse.path("metadata"),
    )
    adopt_new_files(table)
    assert row_multiset(compact(table)) == {(value, 2, 2, 1): 1}
    assert row_multiset(table.read()) == {(0, value): 1, (1, value): 1}


def changes(spark, *rows):
    schema = "change_id int, id bigint, change_kind string, name string, changed_at timestamp_ntz"
    return literal_table(
        spark,
        [(change_id, *row, datetime(2024, 1, 1)) for change_id, row in enumerate(rows)],
        schema,
    )


def test_interrupted_merge_preserves_rows_and_retry_is_idempotent(
    spark, warehouse, monkeypatch
):
    table = KeyedTable(warehouse, "users", ["id"])
    table.load(spark.range(40).selectExpr("id", "'old' AS name"))
    changes_df = changes(spark, *((user_id, "upsert", "new") for user_id in range(40)))
    fail_on_nth_call(monkeypatch, CommitLog, "record", 1)
    with pytest.raises(Outage):
        merge_changes(table, changes_df)
    assert row_multiset(table.read().select("id")) == row_multiset(spark.range(40))
    for _ in range(2):
        merge_changes(table, changes_df)
        assert row_multiset(table.read()) == Counter(
            (user_id, "new") for user_id in range(40)
        )


def test_small_upserts_do_not_rewrite_table(spark, warehouse):
    table = KeyedTable(warehouse, "users", ["id"], fold_after=4)
    table.load(spark.range(100_000).selectExpr("id", "md5(string(id)) AS name"))
    initial_bytes = size_in_bytes(spark, table.location)
    for batch in range(10):
        table.upsert(
            spark.range(batch * 20, batch * 20 + 30, numPartitions=1).selectExpr(
                "id", f"'{batch}' AS name"
            )
        )
    assert size_in_bytes(spark, table.location) < 1.05 * initial_bytes
    assert row_multiset(table.read().where("id < 210")) == Counter(
        (i, str(min(i // 20, 9))) for i in range(210)
    )
    assert spark.table(table.name).count() == 100_000


@pytest.mark.parametrize("fold_after", [1, 16])
def test_merge_handles_deletes_and_null_keys_with_or_without_compaction(
    spark, warehouse, fold_after
):
    table = KeyedTable(warehouse, "users", ["id"], fold_after)
    table.load(spark.range(40).selectExpr("nullif(id, 39) AS id", "'old' AS name"))
    merge_changes(
        table,
        changes(
            spark, (3, "delete", None), (3, "upsert", None), (None, "upsert", "new")
        ),
    )
    assert row_multiset(table.read().where("id = 3")) == {(3, None): 1}
    merge_changes(
        table, changes(spark, *((user_id, "delete", None) for user_id in range(1, 50)))
    )
    spark.sql(f"DROP VIEW {table.name}")
    KeyedTable.restore_all(warehouse)
    assert row_multiset(spark.table(table.name)) == {(0, "old"): 1, (None, "new"): 1}


def test_version_history_orders_late_arriving_changes(spark, warehouse, awkward_data):
    history = VersionHistory(warehouse, "history")
    history.start(read_dataset(spark, awkward_data, "user_accounts"))
    for batch_id in (1, 0, 1):
        history.load(
            read_dataset(spark, awkward_data, "user_changes").where(
                f"_metadata.row_index % 2 = {batch_id}"
            )
        )
    assert_matches_sql(history.versions(), tables_sql.USER_VERSIONS, awkward_data)
    assert_matches_sql(
        history.as_of(datetime(1990, 1, 1)), tables_sql.USERS, awkward_data
    )
    assert_matches_sql(
        history.as_of(datetime(2990, 1, 1)), tables_sql.MERGED_USERS, awkward_data
    )


def test_iceberg_migration_calls_add_files_procedure(users):
    mock_spark = MagicMock()
    migrate_folder(
        IcebergTable(mock_spark, "lake.crm.users", "/old/users", USER_LAYOUT),
        users.schema,
        "/old/meta",
    )
    writer = mock_spark.createDataFrame().writeTo().using()
    writer.partitionedBy.assert_called_once_with("category", "section")
    writer.partitionedBy().createOrReplace.assert_called_once()
    mock_spark.sql.assert_called_with(
        "CALL lake.system.add_files(table => 'lake.crm.users', source_table => '`parquet`.`/old/users`')"
    )
