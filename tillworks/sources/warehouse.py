"""Storage for job outputs and intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillworks.session import is_local
from tillworks.sources.catalog import DEFINITION_FOLDER, Layout, Table
from tillworks.sources.filesystem import (
    list_folders_containing,
    hadoop_path,
    qualify_path,
)
from tillworks.sources.quoting import quote_string

_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, which the cluster names in `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillworks-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in the checkpoint directory and return a DataFrame that reads it back.

    The copy survives executor loss, truncates the lineage and gives the planner accurate sizes for choosing
    join strategies. Its folder is created here and deleted by `release_materialized` or on application exit.
    """
    spark = rows.sparkSession
    folder = f"{get_checkpoint_dir(spark)}/tillworks/intermediate/{uuid.uuid4().hex}"
    rows.write.parquet(folder, mode="errorifexists")
    file_system, path = hadoop_path(spark, folder)
    file_system.deleteOnExit(path)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _MATERIALIZED_PATHS[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files of `materialize` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _MATERIALIZED_PATHS.pop(df, None):
            file_system, path = hadoop_path(df.sparkSession, folder)
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` and clean up on exit, so long-running streams do not accumulate intermediate files."""
    materialized_df = materialize(rows)
    try:
        yield materialized_df
    finally:
        release_materialized(materialized_df)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage, preserving partitioning and the order within each partition.

    This is cheaper than `materialize`, but the planner keeps its size estimate, so errors compound in loops.
    """
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@dataclass(frozen=True)
class Warehouse:
    """A root folder for datasets, with a catalog namespace for the tables stored under it."""

    spark: SparkSession
    root: str
    namespace: str = "tillworks"

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str) -> "Warehouse":
        """Return an empty, uniquely named warehouse under the checkpoint directory."""
        name = f"{prefix}_{uuid.uuid4().hex[:12]}"
        return cls(spark, f"{get_checkpoint_dir(spark)}/tillworks/{name}", name)

    def path(self, *parts: str) -> str:
        """Return the fully qualified path of a dataset under the root."""
        return "/".join((qualify_path(self.spark, self.root), *parts))

    def table(self, name: str, layout: Layout = Layout()) -> Table:
        """Return a handle to the named table, creating the namespace if it does not exist."""
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} LOCATION {quote_string(self.path())}"
        )
        return Table(self.spark, f"{self.namespace}.{name}", self.path(name), layout)

    def restore_tables(self) -> None:
        """Register tables written by previous runs that are missing from the catalog."""
        for table in map(
            self.table,
            list_folders_containing(self.spark, self.path(), DEFINITION_FOLDER),
        ):
            Table.restored(self.spark, table.name, table.location)
