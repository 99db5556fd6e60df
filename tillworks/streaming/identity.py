"""Match a stream of partner records against consumer records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillworks.identity.keys import (
    RULES,
    index_consumers,
    build_probe_keys,
    raw_keys,
    standard_keys,
)
from tillworks.identity.matching import Matcher, record_matches
from tillworks.sources.files import read_folder, write_folder
from tillworks.sources.warehouse import Warehouse, materialize, materialized
from tillworks.streaming.job import StreamJob


class PartnerMatches(StreamJob):
    """Appends one row per record pair and matching rule. Each micro-batch writes its own output partition."""

    name = "partner_matches"

    def __init__(
        self, warehouse: Warehouse, consumers: DataFrame, rules: Sequence[str] = RULES
    ):
        """Parse and index the consumers once for reuse across micro-batches."""
        super().__init__(warehouse)
        self._rules = rules
        self._consumer_keys = materialize(raw_keys(consumers, rules))
        self._index = index_consumers(self._consumer_keys).stored()

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._take_batch)

    def result(self) -> DataFrame:
        return read_folder(
            self.spark,
            self.folder,
            "parquet",
            "omni_id string, partner_id string, match_type string",
        )

    def _take_batch(self, partners_df: DataFrame, batch_id: int) -> None:
        with materialized(
            build_probe_keys(
                standard_keys(partners_df, self._rules), self._index, self._rules
            )
        ) as probe_df:
            matches_df = record_matches(
                Matcher.of_arrivals(self._consumer_keys, probe_df).hits()
            )
            write_folder(matches_df, f"{self.folder}/batch={batch_id}", "parquet")
