"""Coverage and accuracy metrics for the match rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import prevent_inlining, null_if_empty, safe_divide
from tillworks.functions.identifiers import fold, parse_json_fields
from tillworks.identity.keys import JOIN_KEY, RULES
from tillworks.identity.matching import ID_PAIR, Matcher
from tillworks.identity.records import union_parties
from tillworks.operators.skew import join_aggregate
from tillworks.sources.literals import literal_table


def unmatched_ids(
    consumers: DataFrame, partners: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return each party's ids that have no matching record, with their record counts."""
    record_counts = (
        union_parties(consumers, partners)
        .groupBy("party", "id")
        .agg(F.count("*").alias("record_count"))
    )
    matched = union_parties(matcher.matched_consumers(), matcher.matched_partners())
    return record_counts.join(matched, ["id", "party"], "anti").select(
        *record_counts.columns
    )


def match_rates(consumers: DataFrame, matcher: Matcher) -> DataFrame:
    """Compute the consumer match rate per state.

    An id counts in every state where it has a record, and is matched if any of its records matches.
    """
    state = prevent_inlining(parse_json_fields(F.lower("address"), ["state"])["state"])
    consumer_states = consumers.select("id", state.alias("state")).withColumn(
        "state", null_if_empty(fold("state"))
    )
    matched = matcher.matched_consumers().withColumn("matched", F.lit(True))
    return (
        join_aggregate(consumer_states.distinct(), matched, ["id"], "left")
        .groupBy("state")
        .agg(
            F.count("*").alias("consumer_count"),
            F.count("matched").alias("matched_count"),
        )
        .withColumn("match_rate", safe_divide("matched_count", "consumer_count"))
    )


def rule_accuracy(reviews: DataFrame, matcher: Matcher) -> DataFrame:
    """Compute each rule's precision and recall against manual review labels. A pair reviewed twice counts twice."""
    labeled = reviews.where(F.col("is_match").isin(0, 1))
    review_counts = labeled.groupBy(*ID_PAIR).agg(
        F.count("*").alias("fired"), F.sum("is_match").alias("confirmed")
    )
    counts_by_rule = (
        matcher.rules_fired(labeled)
        .join(review_counts, ID_PAIR)
        .groupBy("match_type")
        .agg(F.sum("fired").alias("fired"), F.sum("confirmed").alias("confirmed"))
    )
    true_matches = labeled.agg(F.sum("is_match")).scalar()
    return (
        _fill_missing_rules(counts_by_rule)
        .withColumn("rule_precision", safe_divide("confirmed", "fired"))
        .withColumn("rule_recall", safe_divide("confirmed", true_matches))
    )


def count_match_pairs(matcher: Matcher) -> DataFrame:
    """Count the matching record pairs per rule from key frequencies, without generating the pairs.

    The count is a decimal because the number of pairs for a placeholder value can overflow 64 bits.
    """
    consumer_count, partner_count = (
        F.sum(side).cast("decimal(19)").alias(side) for side in ("held", "offered")
    )
    # Pairs that share both a town and a zip are counted only under the town key.
    pair_count_sql = "sum(held) * sum(offered) - sum(if(town IS NULL, 0, held * offered)) AS record_pairs"
    return _fill_missing_rules(
        matcher.consumer_keys.selectExpr(
            *JOIN_KEY, "town", "copies AS held", "0L AS offered"
        )
        .union(matcher.partner_probes.selectExpr(*JOIN_KEY, "town", "0L", "copies"))
        .groupBy(*JOIN_KEY, "town")
        .agg(consumer_count, partner_count)
        .groupBy(*JOIN_KEY)
        .agg(F.expr(pair_count_sql))
        .groupBy("match_type")
        .agg(F.sum("record_pairs").alias("record_pairs"))
    )


def _fill_missing_rules(counts_by_rule: DataFrame) -> DataFrame:
    """Return the counts by `match_type`, with zeros for missing rules."""
    rules = literal_table(
        counts_by_rule.sparkSession, [(rule,) for rule in RULES], "match_type string"
    )
    return rules.join(counts_by_rule, "match_type", "left").fillna(0)
