"""Crosswalks that map consumer ids to partner ids.

A crosswalk has one row per consumer, so building it should not require a row per matched pair: a placeholder
email or a common name would make that quadratic. Pairs are enumerated only for keys that are infrequent on both
sides. Ids with the same set of hot keys form a group, and groups are matched with each other as blocks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.identity.keys import JOIN_KEY, RULES
from tillworks.identity.matching import Matcher
from tillworks.operators.assignment import PairBlocks, assign
from tillworks.operators.skew import fan_out_join, join_aggregate, count_rows_per_key
from tillworks.sources.warehouse import materialize

HOT_KEY_THRESHOLD = 100


def select_best_partners(matcher: Matcher, crowd: int = HOT_KEY_THRESHOLD) -> DataFrame:
    """Return the best partner and the number of candidates for each matched consumer.

    The best partner matches on the most rules, with ties broken by the smallest id.
    """
    pairs, blocks = _build_candidates(matcher, crowd)
    candidates = pairs.select(
        "left_id",
        "right_id",
        "weight",
        (~F.col("in_block")).cast("bigint").alias("ids"),
    )
    if blocks:
        groups = blocks.right_members.groupBy("right_group").agg(
            F.min("right_id").alias("right_id"), F.count("*").alias("ids")
        )
        best_per_group = _select_best_candidate(
            join_aggregate(blocks.weights, groups, ["right_group"]), "left_group"
        )
        candidates = candidates.unionByName(
            join_aggregate(blocks.left_members, best_per_group, ["left_group"]).drop(
                "left_group"
            )
        )
    return _select_best_candidate(candidates, "left_id").toDF(
        "omni_id", "partner_id", "rule_count", "candidate_count"
    )


def one_to_one(matcher: Matcher, crowd: int = HOT_KEY_THRESHOLD) -> DataFrame:
    """Return a one-to-one matching. A pair is dropped only for a conflicting pair with at least as many rules."""
    return assign(*_build_candidates(matcher, crowd)).toDF(
        "omni_id", "partner_id", "rule_count"
    )


def _select_best_candidate(candidates: DataFrame, group_col: str) -> DataFrame:
    best = F.min(F.struct(-F.col("weight"), "right_id", "weight")).alias("best")
    totals = candidates.groupBy(group_col).agg(best, F.sum("ids").alias("ids"))
    return totals.select(group_col, "best.right_id", "best.weight", "ids")


def _build_candidates(
    matcher: Matcher, crowd: int
) -> tuple[DataFrame, PairBlocks | None]:
    """Build the explicit pairs (left_id, right_id, weight, in_block) and the hot-key blocks, if any.

    A key is hot if it has more than `crowd` rows on either side. `weight` is the number of distinct matching rules.
    """
    consumers = matcher.consumer_keys.select(F.col("id").alias("left_id"), *JOIN_KEY)
    partners = materialize(
        matcher.partner_probes.select(F.col("id").alias("right_id"), *JOIN_KEY)
    )
    hot_keys = (
        count_rows_per_key(consumers, partners, JOIN_KEY)
        .where(F.greatest("left_rows", "right_rows") > crowd)
        .select(*JOIN_KEY)
    )
    weight = F.bit_count("rules")
    if hot_keys.isEmpty():
        pairs = (
            consumers.join(partners, JOIN_KEY)
            .groupBy("left_id", "right_id")
            .agg(_rule_bitmask())
        )
        return pairs.withColumns({"weight": weight, "in_block": F.lit(False)}), None

    hot_keys = materialize(hot_keys)
    left_members, left_keys = _group_by_key_set(
        consumers.join(hot_keys, JOIN_KEY, "semi"), "left"
    )
    right_members, right_keys = _group_by_key_set(
        partners.join(hot_keys, JOIN_KEY, "semi"), "right"
    )
    group_pair = ["left_group", "right_group"]
    block_rules = materialize(
        fan_out_join(left_keys, right_keys, JOIN_KEY)
        .groupBy(*group_pair)
        .agg(_rule_bitmask())
    )
    pairs = (
        consumers.join(hot_keys, JOIN_KEY, "anti")
        .join(partners.join(hot_keys, JOIN_KEY, "anti"), JOIN_KEY)
        .groupBy("left_id", "right_id")
        .agg(_rule_bitmask())
        .join(left_members, "left_id", "left")
        .join(right_members, "right_id", "left")
        .join(block_rules.withColumnRenamed("rules", "block_rules"), group_pair, "left")
        .withColumn("rules", F.expr("rules | coalesce(block_rules, 0)"))
        .withColumns({"weight": weight, "in_block": F.col("block_rules").isNotNull()})
    )
    return pairs, PairBlocks(
        left_members, right_members, block_rules.withColumn("weight", weight)
    )


def _group_by_key_set(id_keys: DataFrame, side: str) -> tuple[DataFrame, DataFrame]:
    """Group ids by a 128-bit digest of their key set. Return the group memberships and each group's keys."""
    id_col, group_col = f"{side}_id", f"{side}_group"
    id_keys = materialize(id_keys.distinct())
    digest = F.concat_ws(
        ":", *(F.bit_xor(F.xxhash64(F.lit(seed), *JOIN_KEY)) for seed in range(2))
    )
    members = materialize(id_keys.groupBy(id_col).agg(digest.alias(group_col)))
    return (
        members,
        id_keys.join(members, id_col).select(group_col, *JOIN_KEY).distinct(),
    )


def _rule_bitmask() -> Column:
    """Aggregate the rules that fired into a bitmask with one bit per rule."""
    bit_position = F.array_position(F.lit(list(RULES)), F.col("match_type")).cast("int")
    return F.bit_or(F.call_function("shiftleft", F.lit(1), bit_position)).alias("rules")
