"""Apache Iceberg tables. Requires a session configured with the Iceberg runtime, SQL extensions and a catalog."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillworks.sources.catalog import Table
from tillworks.sources.quoting import sql_name, format_properties, quote_string


class IcebergTable(Table):
    """An Iceberg table, named catalog.namespace.table, that supports creation, appends and importing existing files.

    Iceberg has native merge and compaction, so the other table maintenance jobs do not apply.
    """

    def create(self, schema: StructType, replace: bool = False) -> None:
        writer = (
            self.spark.createDataFrame([], schema).writeTo(self.name).using("iceberg")
        )
        if self.layout.partition_by:
            writer = writer.partitionedBy(*self.layout.partition_by)
        if replace:
            writer.createOrReplace()
        else:
            writer.create()

    def append(self, rows: DataFrame) -> None:
        rows.writeTo(self.name).append()

    def set_properties(self, properties: Mapping[str, str]) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES {format_properties(properties)}"
        )

    def adopt_files(self, folder: str | None = None) -> None:
        catalog = self.name.partition(".")[0]
        source_table = (
            f"{sql_name(self.layout.file_format)}.{sql_name(folder or self.location)}"
        )
        arguments = f"table => {quote_string(self.name)}, source_table => {quote_string(source_table)}"
        self.spark.sql(f"CALL {catalog}.system.add_files({arguments})")
