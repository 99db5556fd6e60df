"""Streaming jobs that update sales outputs from invoice lines. Late data is never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillworks.functions.dates import DAY_COLUMNS
from tillworks.functions.invoice_fields import INVOICE_COLUMNS, INVOICE_SCHEMA
from tillworks.plans.sales_outputs import COLOR_SPEND
from tillworks.sales.cleaning import CLEAN_SCHEMA, clean_lines
from tillworks.sales.customers import largest_purchase
from tillworks.sales.reports import daily_totals
from tillworks.sources.files import cluster_for_write, read_folder
from tillworks.sources.keyed_table import KeyedTable
from tillworks.streaming.job import (
    LARGE_STATE_SETTINGS,
    SMALL_STATE_SETTINGS,
    StreamJob,
)


class CleanLines(StreamJob):
    """Appends cleaned invoice lines to a Parquet dataset partitioned by day."""

    name = "clean_lines"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        clustered_df = cluster_for_write(
            clean_lines(stream), [F.col(name) for name in DAY_COLUMNS]
        )
        return (
            clustered_df.writeStream.format("parquet")
            .partitionBy(*DAY_COLUMNS)
            .option("path", self.folder)
        )

    def result(self) -> DataFrame:
        return read_folder(self.spark, self.folder, "parquet", CLEAN_SCHEMA)


class DistinctLines(StreamJob):
    """Deduplicates invoice lines, appending the first occurrence unchanged however late duplicates arrive.

    State never expires, so it stores a 32-byte digest of each line instead of the full row.
    """

    name = "distinct_lines"
    settings = LARGE_STATE_SETTINGS

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        # Add 0 to normalize -0.0 to 0.0: they compare equal but cast to different strings.
        columns = (
            F.col(name) + 0 if name == "customerid" else F.col(name)
            for name in INVOICE_COLUMNS
        )
        digest = F.unhex(
            F.sha2(
                F.to_json(F.array(*(column.cast("string") for column in columns))), 256
            )
        )
        deduplicated_df = (
            stream.withColumn("_digest", digest)
            .dropDuplicates(["_digest"])
            .drop("_digest")
        )
        return deduplicated_df.writeStream.format("parquet").option("path", self.folder)

    def result(self) -> DataFrame:
        return read_folder(self.spark, self.folder, "parquet", INVOICE_SCHEMA)


class ColorSpend(StreamJob):
    """Refreshes the JSON export of spend per country and color after each micro-batch."""

    name = COLOR_SPEND.folder
    settings = SMALL_STATE_SETTINGS

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        totals_writer = COLOR_SPEND.derive(stream).writeStream.outputMode("complete")
        return totals_writer.foreachBatch(
            lambda batch_df, _: COLOR_SPEND.store(batch_df, self.warehouse)
        )

    def result(self) -> DataFrame:
        return COLOR_SPEND.read(self.warehouse)


class _UpsertedAggregate(StreamJob):
    """Base class for aggregations that upsert changed rows into a keyed table after each micro-batch."""

    key: str

    def upserts(self, aggregated_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that upserts `aggregated_df` into the keyed table."""
        table = self._table()
        if not self.has_progress():
            table.create(aggregated_df.schema)
        return aggregated_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: table.upsert(batch_df)
        )

    def result(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> KeyedTable:
        return KeyedTable(self.warehouse, self.name, [self.key])


class DailyTotals(_UpsertedAggregate):
    """Maintains daily item and revenue totals, updating earlier days when late data arrives."""

    name = "daily_totals"
    key = "invoice_date"
    settings = SMALL_STATE_SETTINGS

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return self.upserts(daily_totals(stream))


class LargestPurchases(_UpsertedAggregate):
    """Tracks each known customer's largest purchase quantity and when it first occurred."""

    name = "largest_purchases"
    key = "customerid"
    settings = LARGE_STATE_SETTINGS

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return self.upserts(largest_purchase(stream))
