"""File-backed external catalog tables. Dropping or replacing a table does not delete its files."""

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from tillworks.sources.files import WRITE_OPTIONS, cluster_for_write, write_folder
from tillworks.sources.filesystem import CommitLog, exists, move, qualify_path
from tillworks.sources.quoting import sql_name, format_properties, quote_string

# Partition column added when the first external folder (one outside the table location) is registered.
# Holds the source folder, or null for files under the table location.
ADOPTED_FROM = "adopted_from"
DEFINITION_FOLDER = "_definition"


@dataclass(frozen=True)
class Layout:
    """A table's file format, partitioning, bucketing and compression."""

    file_format: str = "parquet"
    partition_by: tuple[str, ...] = ()
    bucket_by: str | None = None
    buckets: int = 0
    # Overrides the format's default codec. Readers detect the codec from the files.
    compression: str | None = None

    def write_options(self) -> dict[str, str]:
        """Return the writer options for the table's data files."""
        return WRITE_OPTIONS[self.file_format] | (
            {"compression": self.compression} if self.compression else {}
        )


@dataclass(frozen=True)
class Table:
    """A reference to a catalog table that may not exist yet."""

    spark: SparkSession
    name: str
    location: str
    layout: Layout = Layout()

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> "Table":
        """Look up an existing table, loading its location and layout from the catalog."""
        details = _describe_table(spark, name)
        columns = spark.catalog.listColumns(name)
        layout = Layout(
            details["Provider"].lower(),
            tuple(
                column.name
                for column in columns
                if column.isPartition and column.name != ADOPTED_FROM
            ),
            next((column.name for column in columns if column.isBucket), None),
            int(details.get("Num Buckets", 0)),
            next(
                iter(
                    re.findall(
                        r"[\[ ]compression=(\w+)", details.get("Storage Properties", "")
                    )
                ),
                None,
            ),
        )
        return cls(spark, name, details["Location"], layout)

    @classmethod
    def restored(cls, spark: SparkSession, name: str, location: str) -> "Table":
        """Load a table from the definition saved at `location`, re-registering it in the catalog if missing."""
        definition = cls(spark, name, location)._definitions.latest()
        layout = definition["layout"] | {
            "partition_by": tuple(definition["layout"]["partition_by"])
        }
        table = cls(spark, name, location, Layout(**layout))
        if not table.exists():
            table._declare(definition)
            table.adopt_files()
        return table

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Refresh the table and read it through the catalog."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def own_rows(self) -> DataFrame:
        """Return the rows stored under the table location, excluding external folders."""
        df = self.read()
        return (
            df.where(F.col(ADOPTED_FROM).isNull()).drop(ADOPTED_FROM)
            if ADOPTED_FROM in df.columns
            else df
        )

    def create(self, schema: StructType, replace: bool = False) -> None:
        """Create an empty table. Fails if the table already exists, unless `replace` is set."""
        if replace:
            self._forget()
        definition = self._new_definition(schema)
        self._declare(definition)
        self._keep(definition)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table with `rows`, creating it if needed."""
        self._save(
            rows,
            "overwrite",
            path=qualify_path(self.spark, self.location),
            partitionOverwriteMode="static",
        )
        self._keep(self._new_definition(rows.schema))

    def append(self, rows: DataFrame) -> None:
        """Append rows to the existing table, matching columns by name."""
        if not self.exists():
            raise LookupError(f"there is no table {self.name} to append to")
        self.finish_replacements()
        if ADOPTED_FROM not in self.spark.table(self.name).columns:
            self._save(rows, "append")
            return
        schema = self.own_rows().schema
        if len(rows.columns) != len(schema):
            raise ValueError(
                f"{self.name} takes the columns {schema.names}, not {rows.columns}"
            )
        df = rows.select(*schema.names).to(schema)
        layout = self.layout
        write_folder(
            df,
            self.location,
            layout.file_format,
            layout.partition_by,
            "append",
            **layout.write_options(),
        )
        self.adopt_files()

    def overwrite_partitions(self, rows: DataFrame) -> None:
        """Dynamically overwrite only the partitions present in `rows`. Requires a table created with `create`."""
        aligned_df = self._clustered(rows).select(*self.spark.table(self.name).columns)
        aligned_df.write.insertInto(self.name, overwrite=True)

    def adopt_files(self, folder: str | None = None) -> None:
        """Register new partitions under the table location and its external folders, without modifying the files.

        `folder` adds an external folder with the same partitioning as the table. A catalog partition has only one
        location, so the `ADOPTED_FROM` partition column is added to allow the same partition values in both.
        """
        definition = self._definitions.latest()
        if folder and (folder := qualify_path(self.spark, folder)) != qualify_path(
            self.spark, self.location
        ):
            definition = self._with_folder(
                definition or self._new_definition(self.own_rows().schema), folder
            )
        external_folders = definition["folders"] if definition else []
        if external_folders and ADOPTED_FROM not in self.spark.table(self.name).columns:
            self._forget()
            self._declare(definition)
        if self.layout.partition_by or external_folders:
            for root in (None, *external_folders):
                files_by_partition = self.partition_files(
                    root or self.location, adopted_from=root
                )
                self._register(
                    {
                        spec: _parent_folder(files[0])
                        for spec, files in files_by_partition.items()
                    }
                )
        self.finish_replacements()
        self.spark.catalog.refreshTable(self.name)

    def partition_files(
        self, root: str, adopted_from: str | None = None
    ) -> dict[str, list[str]]:
        """List the data files under `root`, grouped by the PARTITION clause derived from their paths."""
        schema = self.spark.table(self.name).schema
        parse_spec = self._clause_reader(schema, adopted_from)
        files_by_partition = defaultdict(list)
        if exists(self.spark, root):
            for file in map(
                unquote,
                self.spark.read.load(
                    root, self.layout.file_format, schema
                ).inputFiles(),
            ):
                files_by_partition[parse_spec(_parent_folder(file))].append(file)
        return files_by_partition

    def replace_files(self, files: Sequence[str], rows: DataFrame) -> None:
        """Replace `files` with the `rows` read from them, preserving the DataFrame's partitioning.

        `files` must include every file of the affected partitions. Each partition keeps its folder, since appends
        and incoming files also land there. During the swap the catalog points to a standby copy, so an interruption
        cannot lose or duplicate rows. Replaced files are archived rather than deleted; `unused_files` lists them.
        """
        run_id = uuid.uuid4().hex
        file_format = self.layout.file_format
        partition_by = self.layout.partition_by
        for copy in ("new", "standby"):
            writer = rows.write.options(**self.layout.write_options())
            writer.save(
                self._aside(run_id, copy), file_format, partitionBy=partition_by
            )
        CommitLog(self.spark, self._aside("planned")).record(run_id, list(files))
        self.finish_replacements()

    def finish_replacements(self) -> None:
        """Apply pending replacements logged by `replace_files`. Each step is idempotent, so retries are safe."""
        planned_log, finished_log = (
            CommitLog(self.spark, self._aside(name)) for name in ("planned", "finished")
        )
        for run_id in set(planned_log.names()) - set(finished_log.names()):
            parse_spec, old_files_by_folder = self._clause_reader(
                self.spark.table(self.name).schema
            ), defaultdict(list)
            for file in planned_log.read(run_id):
                old_files_by_folder[_parent_folder(file)].append(file)
            new_files, standby_files = (
                self.partition_files(self._aside(run_id, copy))
                for copy in ("new", "standby")
            )
            self._register(
                {parse_spec(folder): folder for folder in old_files_by_folder}
            )
            for index, (folder, old_files) in enumerate(old_files_by_folder.items()):
                spec = parse_spec(folder)
                self._point(spec, _parent_folder(standby_files[spec][0]))
                for file in old_files:
                    move(self.spark, file, self._aside(run_id, "replaced", str(index)))
                for file in new_files[spec]:
                    move(self.spark, file, folder)
                self._point(spec, folder)
            finished_log.record(run_id)

    def unused_files(self) -> list[str]:
        """List files left by completed replacements. Their rows are in the table, so they are safe to delete."""
        folders = [
            self._aside(run_id)
            for run_id in CommitLog(self.spark, self._aside("finished")).names()
        ]
        reader = self.spark.read.option("recursiveFileLookup", "true")
        existing = [folder for folder in folders if exists(self.spark, folder)]
        return sorted(
            map(
                unquote,
                reader.load(
                    existing, self.layout.file_format, self.read().schema
                ).inputFiles(),
            )
        )

    def set_properties(self, properties: Mapping[str, str]) -> None:
        """Add or update table properties."""
        self.spark.sql(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES {format_properties(properties)}"
        )
        if definition := self._definitions.latest():
            self._keep(
                definition | {"properties": {**definition["properties"], **properties}}
            )

    def properties(self) -> dict[str, str]:
        """Return the table properties."""
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    @property
    def _definitions(self) -> CommitLog:
        """The versioned log of table definitions, stored in a hidden folder that data readers ignore."""
        return CommitLog(self.spark, f"{self.location}/{DEFINITION_FOLDER}")

    def _aside(self, *parts: str) -> str:
        return "/".join((self.location, "_replacements", *parts))

    def _new_definition(self, schema: StructType) -> dict:
        return {
            "schema": schema.jsonValue(),
            "layout": asdict(self.layout),
            "properties": {},
            "folders": [],
        }

    def _keep(self, definition: dict) -> None:
        self._definitions.record(f"{len(self._definitions.names()):08d}", definition)

    def _declare(self, definition: dict) -> None:
        layout = self.layout
        source_fields = (
            [StructField(ADOPTED_FROM, StringType())] if definition["folders"] else []
        )
        fields = [*StructType.fromJson(definition["schema"]), *source_fields]
        columns = ", ".join(
            f"{sql_name(field.name)} {field.dataType.simpleString()}"
            for field in fields
        )
        options = {**layout.write_options(), "partitionOverwriteMode": "dynamic"}
        clauses = [
            f"CREATE TABLE {self.name} ({columns}) USING {layout.file_format} OPTIONS {format_properties(options)}"
        ]
        if partition_by := [
            *layout.partition_by,
            *(field.name for field in source_fields),
        ]:
            clauses.append(f"PARTITIONED BY ({', '.join(map(sql_name, partition_by))})")
        if layout.bucket_by:
            clauses.append(
                f"CLUSTERED BY ({sql_name(layout.bucket_by)}) INTO {layout.buckets} BUCKETS"
            )
        if definition["properties"]:
            clauses.append(
                f"TBLPROPERTIES {format_properties(definition['properties'])}"
            )
        clauses.append(
            f"LOCATION {quote_string(qualify_path(self.spark, self.location))}"
        )
        self.spark.sql(" ".join(clauses))

    def _with_folder(self, definition: dict, folder: str) -> dict:
        """Validate an external folder, then save and return the definition with that folder added."""
        if folder in definition["folders"]:
            return definition
        if self.layout.bucket_by or not exists(self.spark, folder):
            raise ValueError(
                f"{folder} must exist, and {self.name} must have no buckets"
            )
        for root in (qualify_path(self.spark, self.location), *definition["folders"]):
            if f"{folder}/".startswith(f"{root}/") or f"{root}/".startswith(
                f"{folder}/"
            ):
                raise ValueError(
                    f"{folder} overlaps {root}, whose files {self.name} already reads"
                )
        self.partition_files(folder)
        definition = definition | {
            "properties": self.properties(),
            "folders": [*definition["folders"], folder],
        }
        self._keep(definition)
        return definition

    def _forget(self) -> None:
        """Drop the table from the catalog, raising an error if that would delete the files at this location."""
        if self.exists():
            details = _describe_table(self.spark, self.name)
            table_path = qualify_path(self.spark, self.location) + "/"
            if details["Type"] == "MANAGED" and table_path.startswith(
                details["Location"] + "/"
            ):
                raise ValueError(
                    f"replacing the managed table {self.name} would delete {self.location}"
                )
            self.spark.sql(f"DROP TABLE {self.name}")

    def _save(self, rows: DataFrame, mode: str, **options: str) -> None:
        layout = self.layout
        writer = self._clustered(rows).write.options(
            **layout.write_options(), **options
        )
        if layout.bucket_by:
            writer = writer.bucketBy(layout.buckets, layout.bucket_by)
        writer.saveAsTable(
            self.name, layout.file_format, mode, list(layout.partition_by) or None
        )

    def _clustered(self, rows: DataFrame) -> DataFrame:
        """Cluster `rows` by output partition and bucket.

        Unpartitioned tables skip the shuffle: there are few enough buckets for every task to write all of them.
        """
        layout = self.layout
        keys = [rows[name] for name in layout.partition_by]
        if keys and layout.bucket_by:
            keys.append(F.pmod(F.hash(layout.bucket_by), F.lit(layout.buckets)))
        return cluster_for_write(rows, keys)

    def _register(self, folders: Mapping[str, str]) -> None:
        if folders:
            partitions = " ".join(
                f"{spec} LOCATION {quote_string(folder)}"
                for spec, folder in folders.items()
            )
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partitions}")

    def _point(self, spec: str, folder: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} {spec} SET LOCATION {quote_string(folder)}"
        )

    def _clause_reader(
        self, schema: StructType, adopted_from: str | None = None
    ) -> Callable[[str], str]:
        """Return a function that parses a partition path into a PARTITION clause."""
        partition_by = self.layout.partition_by
        source_term = (
            f"{ADOPTED_FROM} = {quote_string(adopted_from) if adopted_from else 'NULL'}"
        )

        def parse_segment(name: str, segment: str) -> str:
            key, _, value = map(unquote, segment.partition("="))
            if key.lower() != name.lower():
                raise ValueError(
                    f"the folder {segment} stands where {self.name} has its partitions by {name}"
                )
            # Normalize integer partition values to match the catalog, which stores month=01 as month=1.
            if isinstance(schema[name].dataType, IntegralType) and value.isdigit():
                value = str(int(value))
            return f"{sql_name(name)} = {quote_string(value)}"

        def parse_spec(folder: str) -> str:
            terms = list(
                map(
                    parse_segment, partition_by, folder.split("/")[-len(partition_by) :]
                )
            )
            return f"PARTITION ({', '.join([*terms, source_term] if ADOPTED_FROM in schema.names else terms)})"

        return parse_spec


def _parent_folder(file: str) -> str:
    return file.rpartition("/")[0]


def _describe_table(spark: SparkSession, name: str) -> dict[str, str]:
    return {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    }
