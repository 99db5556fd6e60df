"""Incrementally maintained SCD Type 2 history: every row version with its validity period."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.operators.skew import join_aggregate
from tillworks.sources.keyed_table import KeyedTable
from tillworks.sources.warehouse import Warehouse, materialized

_METADATA_COLUMNS = (
    "id",
    "valid_from",
    "change_id",
    "is_delete",
    "version_no",
    "valid_to",
)


class VersionHistory:
    """Version history of rows keyed by `id`. Deletes are kept as tombstones so late changes are ordered correctly.

    A load renumbers only the affected ids and writes only new or changed versions.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self._events = KeyedTable(warehouse, name, ["id", "valid_from"])

    def start(self, df: DataFrame) -> None:
        """Load `df` as the initial version of each id, with an unbounded (null) `valid_from`."""
        null_ts = F.lit(None).cast("timestamp_ntz")
        defaults = {
            "valid_from": null_ts,
            "change_id": F.lit(None).cast("bigint"),
            "is_delete": F.lit(False),
        }
        self._events.load(
            df.withColumns(
                defaults | {"version_no": F.lit(1).cast("bigint"), "valid_to": null_ts}
            )
        )

    def load(self, changes: DataFrame) -> None:
        """Merge possibly out-of-order or duplicate changes, keeping the highest `change_id` per id and timestamp."""
        existing = join_aggregate(
            self._events.read(), changes.select("id").distinct(), ["id"], "semi"
        )
        event_cols = [
            "change_id",
            "is_delete",
            *existing.drop(*_METADATA_COLUMNS).columns,
        ]
        incoming = changes.selectExpr(
            "*", "changed_at AS valid_from", "change_kind <=> 'delete' AS is_delete"
        )
        deduplicated = (
            existing.select("id", "valid_from", *event_cols)
            .union(incoming.select("id", "valid_from", *event_cols))
            .groupBy("id", "valid_from")
            .agg(F.max(F.struct(*event_cols)).alias("event"))
            .select("id", "valid_from", "event.*")
        )
        with materialized(deduplicated) as events:
            self._events.upsert(
                _with_version_columns(events)
                .select(*existing.columns)
                .subtract(existing)
            )

    def versions(self) -> DataFrame:
        """Return all versions. `valid_from` is null for initial rows, and `valid_to` is null for current rows."""
        events = self._events.read()
        value_cols = events.drop(*_METADATA_COLUMNS).columns
        return events.where("NOT is_delete").select(
            "id", "version_no", *value_cols, "valid_from", "valid_to"
        )

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return a snapshot of the table as of a timezone-naive timestamp."""
        ts_literal = f"TIMESTAMP_NTZ'{timestamp}'"
        snapshot = self.versions().where(
            f"(valid_from > {ts_literal} OR valid_to <= {ts_literal}) IS NOT TRUE"
        )
        return snapshot.drop("version_no", "valid_from", "valid_to")


def _with_version_columns(events: DataFrame) -> DataFrame:
    """Add `version_no` and `valid_to`, using separate windows across and within days to avoid skew on hot ids."""
    events = events.withColumn(
        "_day", F.coalesce(F.unix_date(F.to_date("valid_from")), F.lit(-(2**31)))
    )
    by_day = Window.partitionBy("id").orderBy("_day")
    within_day = Window.partitionBy("id", "_day").orderBy("valid_from")
    version_count = F.count_if(~F.col("is_delete"))
    daily_stats = events.groupBy("id", "_day").agg(
        (F.sum(version_count).over(by_day) - version_count).alias("_earlier"),
        F.lead(F.min("valid_from")).over(by_day).alias("_next"),
    )
    return events.join(daily_stats, ["id", "_day"]).withColumns(
        {
            "version_no": F.col("_earlier") + version_count.over(within_day),
            "valid_to": F.coalesce(F.lead("valid_from").over(within_day), "_next"),
        }
    )
