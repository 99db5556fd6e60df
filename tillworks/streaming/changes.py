"""Apply a change data capture (CDC) stream to a table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillworks.plans.table_upkeep import apply_changes, get_latest_changes
from tillworks.sources.keyed_table import KeyedTable
from tillworks.sources.warehouse import Warehouse
from tillworks.streaming.job import LARGE_STATE_SETTINGS, StreamJob


class TableChanges(StreamJob):
    """Merges change events into a keyed table, handling late, out-of-order and duplicate events.

    The state store holds the latest change per key, including deletes, so a stale event cannot
    overwrite a newer row or reinsert a deleted one.
    """

    settings = LARGE_STATE_SETTINGS

    def __init__(self, warehouse: Warehouse, table: KeyedTable):
        self.name = f"changes_to_{table.name}"
        super().__init__(warehouse)
        self._table = table

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        changes_writer = get_latest_changes(
            stream, self._table.keys
        ).writeStream.outputMode("update")
        return changes_writer.foreachBatch(
            lambda batch_df, _: apply_changes(self._table, batch_df)
        )

    def result(self) -> DataFrame:
        return self._table.read()
