"""Catalog table maintenance: creation, migration, merges and compaction."""

import logging
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.sources.catalog import ADOPTED_FROM, Layout, Table
from tillworks.sources.files import read_folder
from tillworks.sources.filesystem import qualify_path
from tillworks.sources.keyed_table import KeyedTable
from tillworks.sources.warehouse import materialize

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20
# Changes are ordered by timestamp, with the change id as the tiebreaker.
CHANGE_ORDER = ("changed_at", "change_id")


def create_with_locations(
    table: Table, schema: StructType, metadata_path: str, replace: bool = False
) -> None:
    """Create an empty table and record its data and metadata paths as table properties."""
    table.create(schema, replace)
    table.set_properties(
        {"write.data.path": table.location, "write.metadata.path": metadata_path}
    )
    log.info("%s has the properties %s", table.name, table.properties())


def migrate_folder(table: Table, schema: StructType, metadata_path: str) -> None:
    """Migrate the Parquet folder at the table's location in place, replacing any table with the same name."""
    create_with_locations(table, schema, metadata_path, replace=True)
    table.adopt_files()


def adopt_new_files(table: Table, folder: str | None = None) -> None:
    """Register new files under the table's location, or in an external `folder`, without modifying them.

    Raise if any file's row count in the table then differs from its row count on disk.
    """
    table.adopt_files(folder)
    root = qualify_path(table.spark, folder or table.location)
    is_internal = root == qualify_path(table.spark, table.location)
    table_df = (
        table.own_rows()
        if is_internal
        else table.read().where(F.col(ADOPTED_FROM) == root).drop(ADOPTED_FROM)
    )
    source_df = read_folder(
        table.spark, root, table.layout.file_format, table_df.schema
    )
    file_key = [_partition_key(table), "_metadata.file_name"]
    deltas = source_df.select(*file_key, F.lit(1).alias("rows")).union(
        table_df.select(*file_key, F.lit(-1))
    )
    mismatches = (
        deltas.groupBy("_partition", "file_name")
        .agg(F.sum("rows").alias("rows"))
        .where("rows != 0")
        .take(5)
    )
    if mismatches:
        raise RuntimeError(
            f"{table.name} does not match the files in {root}: {mismatches}"
        )


def get_latest_changes(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Return the latest change for each key by `CHANGE_ORDER`. Also supports streaming DataFrames."""
    value_cols = [
        name for name in changes.columns if name not in (*keys, *CHANGE_ORDER)
    ]
    latest = F.max(F.struct(*CHANGE_ORDER, *value_cols)).alias("latest")
    return changes.groupBy(*keys).agg(latest).select(*keys, "latest.*")


def apply_changes(table: KeyedTable, latest_changes: DataFrame) -> None:
    """Delete rows whose `change_kind` is 'delete' and upsert the rest. Expects at most one change per key."""
    table.upsert(latest_changes, is_delete=F.col("change_kind").eqNullSafe("delete"))


def merge_changes(table: KeyedTable, changes: DataFrame) -> None:
    """Idempotently merge a batch of changes into a table. Changes may be out of order or duplicated."""
    apply_changes(table, get_latest_changes(changes, table.keys))


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite each partition that would fit in fewer files of about `target_bytes`.

    Returns one row per partition with its `row_count`, `files_before` and `files_after`.
    """
    partition_by = table.layout.partition_by
    if not partition_by or table.layout != Layout("parquet", partition_by):
        raise ValueError(
            f"{table.name} must be partitioned Parquet without buckets to be compacted"
        )
    table.finish_replacements()
    files = materialize(_file_sizes(table))
    sizes_before = _partition_sizes(files, table)
    num_files = F.ceil(F.col("bytes") / target_bytes).alias("_files")
    _rewrite_partitions(
        table,
        files,
        sizes_before.where(num_files < F.col("files")).select("_partition", num_files),
    )
    return materialize(
        _partition_sizes(_file_sizes(table), table)
        .join(
            sizes_before.select("_partition", F.col("files").alias("files_before")),
            "_partition",
        )
        .select(
            *partition_by,
            "row_count",
            "files_before",
            F.col("files").alias("files_after"),
        )
    )


def _rewrite_partitions(
    table: Table, files: DataFrame, partitions_to_compact: DataFrame
) -> None:
    """Rewrite each given partition, distributing its rows evenly across its target number of `_files`.

    Only the listed files are read and replaced, so files added concurrently are preserved. Their paths are
    collected to the driver, as Spark does to plan any scan of them.
    """
    files_to_compact = files.withColumn("_partition", _partition_key(table)).join(
        partitions_to_compact, "_partition"
    )
    file_list = files_to_compact.select("file_path", "_partition", "_files").collect()
    if not file_list:
        return
    paths = [unquote(row.file_path) for row in file_list]
    schema = table.own_rows().schema
    df = (
        table.spark.read.schema(schema)
        .option("basePath", table.location)
        .parquet(*paths)
    )
    row_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_spot")
    repartitioned = (
        df.select("*", _partition_key(table), row_hash)
        .join(partitions_to_compact, "_partition")
        .repartition(
            sum(dict(row[1:] for row in file_list).values()),
            "_partition",
            F.pmod("_spot", "_files"),
        )
    )
    table.replace_files(paths, repartitioned.select(*schema.names))


def _file_sizes(table: Table) -> DataFrame:
    return (
        table.own_rows()
        .groupBy(
            *table.layout.partition_by, "_metadata.file_path", "_metadata.file_size"
        )
        .count()
    )


def _partition_sizes(files: DataFrame, table: Table) -> DataFrame:
    return (
        files.groupBy(*table.layout.partition_by)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
        )
        .select("*", _partition_key(table))
    )


def _partition_key(table: Table) -> Column:
    """Encode the partition values as one non-null JSON string. Filters on it support partition pruning."""
    return F.to_json(F.struct(*table.layout.partition_by)).alias("_partition")
