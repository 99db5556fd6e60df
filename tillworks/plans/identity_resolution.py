"""Batch and incremental identity resolution between two parties."""

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.identity import records
from tillworks.identity.keys import (
    KEY_SCHEMA,
    RULES,
    index_consumers,
    build_probe_keys,
    raw_keys,
    standard_keys,
    prefilter_partner_keys,
)
from tillworks.identity.matching import (
    ID_PAIR,
    Matcher,
    match_detail,
    match_summary,
    record_matches,
    rule_counts,
)
from tillworks.session import run_concurrently
from tillworks.sources.files import export, for_all_cores, write_folder
from tillworks.sources.filesystem import CommitLog
from tillworks.sources.warehouse import Warehouse, checkpoint, materialize

log = logging.getLogger(__name__)

_COUNTS_SCHEMA = ", ".join(
    [*(f"{name} string" for name in ID_PAIR), *(f"{rule} bigint" for rule in RULES)]
)


def resolve(
    spark: SparkSession,
    consumer_path: str,
    partner_path: str,
    output_folder: str,
    rules: Sequence[str] = ("address",),
    symmetric: bool = False,
    ignore_email_case: bool = False,
) -> DataFrame:
    """Match two parties' Parquet records, overwrite each stage's CSV output, and return the overlap summary."""

    def write_stage(stage: str, df: DataFrame) -> DataFrame:
        log.info("writing %s", stage)
        return export(df, f"{output_folder}/{stage}", "csv")

    consumers, partners = spark.read.parquet(consumer_path), spark.read.parquet(
        partner_path
    )
    if ignore_email_case:
        consumers, partners = (
            df.withColumn("email", F.lower("email")) for df in (consumers, partners)
        )
    hits, *_ = run_concurrently(
        spark,
        lambda: checkpoint(Matcher.of(consumers, partners, rules, symmetric).hits()),
        lambda: write_stage(
            "consumer_identifiers",
            records.explode_identifiers(for_all_cores(consumers)),
        ),
        lambda: write_stage("flat_partners", records.flatten(for_all_cores(partners))),
        lambda: write_stage(
            "standard_partners", records.standard_partners(for_all_cores(partners))
        ),
    )
    detail, _ = run_concurrently(
        spark,
        lambda: write_stage("match_detail", match_detail(rule_counts(hits))),
        lambda: write_stage("record_matches", record_matches(hits)),
    )
    return write_stage("match_summary", match_summary(detail))


class IncrementalMatching:
    """Incrementally maintain the match detail as either party delivers more records.

    Each load's keys are stored and matched against the other party's keys so far. The new rule match counts go
    into a per-load folder, and the detail sums them by id pair. A load therefore writes only new data and is
    idempotent, whether it is rerun after completing or after an interruption.
    """

    def __init__(self, warehouse: Warehouse, rules: Sequence[str] = RULES):
        self._spark = warehouse.spark
        self._rules = rules
        self._keys_folder = warehouse.path("match_keys")
        self._counts_folder = warehouse.path("match_counts")
        self._setup = CommitLog(self._spark, warehouse.path("match_loads"))
        self._received = CommitLog(
            self._spark, warehouse.path("match_loads", "received")
        )
        self._merged = CommitLog(self._spark, warehouse.path("match_loads", "merged"))

    def load(self, load_name: str, consumers: DataFrame, partners: DataFrame) -> None:
        """Ingest a load uniquely identified by `load_name`. Either input may be empty."""
        self._fix_rules()
        received = self._received.names()
        if load_name not in received:
            keys = raw_keys(consumers, self._rules), standard_keys(
                partners, self._rules
            )
            writes = (
                partial(
                    write_folder,
                    df,
                    f"{self._keys_folder}/{party}/{len(received)}",
                    "parquet",
                )
                for party, df in zip(records.PARTIES, keys, strict=True)
            )
            run_concurrently(self._spark, *writes)
            self._received.record(load_name, len(received))
        unmerged = {*received, load_name} - set(self._merged.names())
        for load_id, pending_name in sorted(
            (self._received.read(name), name) for name in unmerged
        ):
            self._merge(load_id)
            self._merged.record(pending_name)
            log.info("merged the matches of load %s", pending_name)

    def detail(self) -> DataFrame:
        """Return the match detail for all records loaded so far."""
        folders = (
            f"{self._counts_folder}/{self._received.read(name)}"
            for name in self._merged.names()
        )
        counts = self._spark.read.schema(_COUNTS_SCHEMA).parquet(*folders)
        return match_detail(
            counts.groupBy(*ID_PAIR).agg(*(F.sum(rule).alias(rule) for rule in RULES))
        )

    def _fix_rules(self) -> None:
        """Pin the rules on the first load and reject later changes, because stored keys are rule-specific."""
        if "rules" not in self._setup:
            self._setup.record("rules", sorted(set(self._rules)))
        elif set(pinned_rules := self._setup.read("rules")) != set(self._rules):
            raise ValueError(f"earlier loads were matched by the rules {pinned_rules}")

    def _merge(self, load_id: int) -> None:
        match_jobs = [partial(self._hits, [load_id], range(load_id + 1))]
        if load_id > 0:
            match_jobs.append(partial(self._hits, range(load_id), [load_id]))
        new_hits = reduce(DataFrame.union, run_concurrently(self._spark, *match_jobs))
        write_folder(
            rule_counts(new_hits), f"{self._counts_folder}/{load_id}", "parquet"
        )

    def _hits(
        self, consumer_load_ids: Sequence[int], partner_load_ids: Sequence[int]
    ) -> DataFrame:
        """Match the given loads of each party, prefiltering each side against the other before the shuffle."""
        consumer_keys = self._keys("consumer", consumer_load_ids)
        index = index_consumers(consumer_keys)
        partner_keys = prefilter_partner_keys(
            self._keys("partner", partner_load_ids), consumer_keys, index.kind_sizes
        )
        probe_keys = materialize(build_probe_keys(partner_keys, index, self._rules))
        return Matcher.of_arrivals(consumer_keys, probe_keys).hits()

    def _keys(self, party: str, load_ids: Sequence[int]) -> DataFrame:
        return self._spark.read.schema(KEY_SCHEMA).parquet(
            *(f"{self._keys_folder}/{party}/{i}" for i in load_ids)
        )
