"""Match consumers to partners using the rules in `keys`, and report on the matches."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.identity.keys import (
    JOIN_KEY,
    RULES,
    index_consumers,
    build_probe_keys,
    raw_keys,
    standard_keys,
)
from tillworks.operators.bloom import BloomFilter
from tillworks.operators.overlap import find_shared_tokens
from tillworks.operators.skew import fan_out_join, join_aggregate, repeat_rows
from tillworks.session import run_concurrently
from tillworks.sources.warehouse import checkpoint

ID_PAIR = ["omni_id", "partner_id"]


@dataclass(frozen=True)
class Matcher:
    """The match keys of both parties, prepared for an equi-join.

    Only `hits` enumerates pairs. Queries about single ids or given pairs run directly on the keys, so a
    placeholder value shared by many records does not make them quadratic.
    """

    consumer_keys: DataFrame
    partner_probes: DataFrame

    @classmethod
    def of(
        cls,
        consumers: DataFrame,
        partners: DataFrame,
        rules: Sequence[str] = RULES,
        symmetric: bool = False,
    ) -> "Matcher":
        """Build a matcher from both parties' records. With `symmetric`, consumers are standardized like partners."""
        consumer_keys = (standard_keys if symmetric else raw_keys)(consumers, rules)
        partner_keys = standard_keys(partners, rules)
        checkpointed = run_concurrently(
            consumers.sparkSession,
            lambda: checkpoint(consumer_keys),
            lambda: checkpoint(partner_keys),
        )
        return cls.of_keys(*checkpointed, rules)

    @classmethod
    def of_keys(
        cls,
        consumer_keys: DataFrame,
        partner_keys: DataFrame,
        rules: Sequence[str] = RULES,
    ) -> "Matcher":
        """Build a matcher from both parties' materialized keys.

        Substring probes are checkpointed because they are read for sizing and again for the join.
        """
        probes = build_probe_keys(partner_keys, index_consumers(consumer_keys), rules)
        return cls(
            consumer_keys, probes if probes is partner_keys else checkpoint(probes)
        )

    @classmethod
    def of_arrivals(
        cls, consumer_keys: DataFrame, materialized_probes: DataFrame
    ) -> "Matcher":
        """Build a matcher for an incoming batch of partners against a much larger set of consumers.

        A broadcast Bloom filter of the probes drops nearly all irrelevant consumer keys, so those are scanned
        but never shuffled.
        """
        key_hash = F.xxhash64(*JOIN_KEY)
        candidate_keys = BloomFilter.of(materialized_probes, key_hash).sift(
            consumer_keys, key_hash
        )
        return cls(checkpoint(candidate_keys), materialized_probes)

    def hits(self) -> DataFrame:
        """Rows (omni_id, partner_id, match_type, record_pairs) whose counts add up to all rule firings."""
        consumers = self.consumer_keys.withColumnsRenamed(
            {"id": "omni_id", "copies": "held", "town": "home"}
        )
        partners = self.partner_probes.withColumnRenamed("id", "partner_id")
        joined = fan_out_join(consumers, partners, JOIN_KEY, counts=["held", "copies"])
        counted_by_town_key = F.coalesce(F.col("home") == F.col("town"), F.lit(False))
        return joined.where(~counted_by_town_key).select(
            *ID_PAIR,
            "match_type",
            (F.col("held") * F.col("copies")).alias("record_pairs"),
        )

    def matched_consumers(self) -> DataFrame:
        """Return the distinct consumer ids with at least one match."""
        distinct_probes = self.partner_probes.select(*JOIN_KEY).distinct()
        return (
            join_aggregate(self.consumer_keys, distinct_probes, JOIN_KEY, "semi")
            .select("id")
            .distinct()
        )

    def matched_partners(self) -> DataFrame:
        """Return the distinct partner ids with at least one match."""
        distinct_keys = self.consumer_keys.select(*JOIN_KEY).distinct()
        return (
            join_aggregate(self.partner_probes, distinct_keys, JOIN_KEY, "semi")
            .select("id")
            .distinct()
        )

    def rules_fired(self, id_pairs: DataFrame) -> DataFrame:
        """The distinct (omni_id, partner_id, match_type) that fire among the given id pairs."""
        consumers = self.consumer_keys.select(F.col("id").alias("omni_id"), *JOIN_KEY)
        partners = self.partner_probes.select(
            F.col("id").alias("partner_id"), *JOIN_KEY
        )
        shared_keys = find_shared_tokens(
            id_pairs.select(*ID_PAIR), consumers, partners, JOIN_KEY
        )
        return shared_keys.select(*ID_PAIR, "match_type").distinct()


def record_matches(hits: DataFrame) -> DataFrame:
    """One row (omni_id, partner_id, match_type) per record pair and rule that fires."""
    return repeat_rows(hits, "record_pairs")


def rule_counts(hits: DataFrame) -> DataFrame:
    """Pivot hits to one row per id pair, with a column per rule that counts its matching record pairs."""
    counts = (
        F.expr(f"sum(if(match_type = '{rule}', record_pairs, 0)) AS {rule}")
        for rule in RULES
    )
    return hits.groupBy(*ID_PAIR).agg(*counts)


def match_detail(counts: DataFrame, distinct_rules: bool = False) -> DataFrame:
    """Format the output of `rule_counts` as `match_elements`, such as 'email,email,phone'.

    With `distinct_rules`, each matching rule is listed only once.
    """

    def repeat_rule_name(rule: str) -> Column:
        repetitions = (F.col(rule) > 0 if distinct_rules else F.col(rule)).cast("int")
        return F.repeat(F.lit(f",{rule}"), repetitions)

    return counts.select(
        *ID_PAIR,
        F.substr(F.concat(*map(repeat_rule_name, RULES)), F.lit(2)).alias(
            "match_elements"
        ),
    )


def match_summary(detail: DataFrame) -> DataFrame:
    """Count each party's distinct ids per combination of rules."""
    return detail.groupBy("match_elements").agg(
        F.count_distinct("omni_id").alias("omni_id_count"),
        F.count_distinct("partner_id").alias("partner_id_count"),
    )


def find_duplicate_accounts(
    records: DataFrame, rules: Sequence[str] = RULES
) -> DataFrame:
    """Return ordered pairs of different ids that match within one party, with the distinct rules that fired."""
    hits = (
        Matcher.of(records, records, rules)
        .hits()
        .where(F.col("omni_id") != F.col("partner_id"))
    )
    return match_detail(rule_counts(hits), distinct_rules=True)
