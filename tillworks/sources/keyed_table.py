"""Merge-on-read tables with one row per key, where upsert cost scales with the batch size."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.sources.filesystem import (
    CommitLog,
    list_folders_containing,
    hadoop_path,
    size_in_bytes,
)
from tillworks.sources.literals import literal_table
from tillworks.sources.quoting import sql_name
from tillworks.sources.warehouse import Warehouse

_VERSIONS_FOLDER = "_versions"


class KeyedTable:
    """A base Parquet folder plus one folder per change batch, exposed as a view of the latest row per key.

    A batch becomes visible once it is in the commit log, so a crash loses no rows and the catalog can be
    rebuilt from storage. After `fold_after` batches, the changes are compacted into a single batch, or into
    the base data if they have reached half its size. Null is a valid key. Concurrent writers are not supported.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, keys: Sequence[str], fold_after: int = 16
    ):
        self.keys = list(keys)
        self.name = warehouse.table(name).name
        self.location = warehouse.path(name)
        self._spark = warehouse.spark
        self._fold_after = fold_after
        self._versions = CommitLog(self._spark, f"{self.location}/{_VERSIONS_FOLDER}")
        self._written: set[str] = set()

    @classmethod
    def restore_all(cls, warehouse: Warehouse) -> None:
        """Register the warehouse's keyed tables from previous runs in the catalog."""
        for name in list_folders_containing(
            warehouse.spark, warehouse.path(), _VERSIONS_FOLDER
        ):
            cls(
                warehouse,
                name,
                CommitLog(
                    warehouse.spark, warehouse.path(name, _VERSIONS_FOLDER)
                ).latest()["keys"],
            ).read()

    def exists(self) -> bool:
        """Return whether the table exists in storage, regardless of the catalog."""
        return bool(self._versions.names())

    def create(self, schema: StructType) -> None:
        """Create an empty table with the given schema, replacing any existing one."""
        self.load(literal_table(self._spark, [], schema))

    def load(self, df: DataFrame) -> None:
        """Create or replace the table with the contents of `df`."""
        version_number = len(self._versions.names())
        metadata = {"keys": self.keys, "columns": df.columns}
        self._commit(
            {
                "number": version_number,
                **metadata,
                "rows": self._write(df),
                "changes": [],
            }
        )

    def read(self) -> DataFrame:
        """Refresh the catalog view and return the latest snapshot."""
        self._publish(self._versions.latest())
        return self._spark.table(self.name)

    def upsert(self, changes_df: DataFrame, is_delete: Column | None = None) -> None:
        """Upsert `changes_df` by key, deleting the keys where `is_delete` is true."""
        version = self._versions.latest()
        version_number = version["number"] + 1
        delete_flag = F.lit(False) if is_delete is None else is_delete
        batch_df = changes_df.select(
            *version["columns"],
            delete_flag.alias("_deleted"),
            F.lit(version_number).alias("_batch"),
        )
        version |= {
            "number": version_number,
            "changes": [*version["changes"], self._write(batch_df)],
        }
        self._commit(version)
        if len(version["changes"]) >= self._fold_after:
            self._fold(version)

    def _fold(self, version: dict) -> None:
        """Compact the change batches, deleting only folders this writer created that were already superseded."""
        active_folders = [version["rows"], *version["changes"]]
        for stale_folder in self._written - set(active_folders):
            file_system, path = hadoop_path(
                self._spark, f"{self.location}/{stale_folder}"
            )
            file_system.delete(path, True)
            self._written.remove(stale_folder)
        base_size, *change_sizes = (
            size_in_bytes(self._spark, f"{self.location}/{folder}")
            for folder in active_folders
        )
        if 2 * sum(change_sizes) >= base_size:
            self.load(self.read())
        else:
            compacted_folder = self._write(
                self._spark.sql(self._latest_changes(version))
            )
            self._commit(
                version
                | {"number": version["number"] + 1, "changes": [compacted_folder]}
            )

    def _write(self, df: DataFrame) -> str:
        folder = uuid.uuid4().hex
        df.write.parquet(f"{self.location}/{folder}")
        self._written.add(folder)
        return folder

    def _commit(self, version: dict) -> None:
        self._versions.record(f"{version['number']:012d}", version)
        self._publish(version)

    def _publish(self, version: dict) -> None:
        """Create or replace the view for `version`. Only changes are ranked; base rows just need an anti join."""
        columns = ", ".join(map(sql_name, version["columns"]))
        query = f"SELECT {columns} FROM {self._files([version['rows']])} stored"
        if version["changes"]:
            join_condition = " AND ".join(
                f"stored.{key} <=> changed.{key}" for key in map(sql_name, self.keys)
            )
            query += (
                f" ANTI JOIN {self._files(version['changes'])} changed ON {join_condition}"
                f" UNION ALL SELECT {columns} FROM ({self._latest_changes(version)}) WHERE NOT _deleted"
            )
        self._spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {query}")

    def _latest_changes(self, version: dict) -> str:
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(map(sql_name, self.keys))} ORDER BY _batch DESC) AS _age"
        return f"SELECT * EXCEPT (_age) FROM (SELECT *, {rank_expr} FROM {self._files(version['changes'])}) WHERE _age = 1"

    def _files(self, folders: Sequence[str]) -> str:
        return "parquet." + sql_name(f"{self.location}/{{{','.join(folders)}}}")
