"""Greedy one-to-one bipartite matching that prefers higher-weight pairs."""

from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.ordering import with_group_positions
from tillworks.operators.skew import join_aggregate
from tillworks.sources.warehouse import materialize


@dataclass(frozen=True)
class PairBlocks:
    """Candidate pairs too numerous to enumerate. Each block is the cross product of a left and a right group."""

    # (left_id, left_group) and (right_id, right_group); an id is in at most one group.
    left_members: DataFrame
    right_members: DataFrame
    # (left_group, right_group, weight), with few distinct weights. A pair with a higher weight than its block
    # is also listed explicitly.
    weights: DataFrame


def assign(pairs: DataFrame, blocks: PairBlocks | None = None) -> DataFrame:
    """Select a one-to-one matching from `pairs` (left_id, right_id, weight) and `blocks`.

    Every unselected pair shares an id with a selected pair of equal or higher weight.
    """
    pairs = materialize(pairs.select("left_id", "right_id", "weight"))
    if blocks is None:
        return _assign_explicit_pairs(pairs)
    assigned = pairs.limit(0)
    for weight in sorted(
        blocks.weights.agg(F.collect_set("weight")).first()[0], reverse=True
    ):
        eligible = materialize(
            _filter_unassigned(pairs.where(F.col("weight") >= weight), assigned)
        )
        assigned = _assign_block_pairs(
            blocks,
            weight,
            materialize(assigned.unionByName(_assign_explicit_pairs(eligible))),
        )
    return assigned.unionByName(
        _assign_explicit_pairs(materialize(_filter_unassigned(pairs, assigned)))
    )


def _assign_explicit_pairs(pairs: DataFrame) -> DataFrame:
    """Iteratively select the pairs that rank highest for both their left and right ids.

    Ties are broken by a new random order in each iteration, which keeps the iteration count logarithmic.
    """
    assignments = [pairs.limit(0)]
    while not pairs.isEmpty():
        priority = F.struct(
            "weight",
            F.xxhash64(F.lit(len(assignments)), "left_id", "right_id"),
            "left_id",
            "right_id",
        )
        mutual_best = materialize(
            pairs.select(
                F.posexplode(F.array("left_id", "right_id")).alias("side", "id"),
                priority.alias("pair"),
            )
            .groupBy("side", "id")
            .agg(F.max("pair").alias("pair"))
            .groupBy("pair.left_id", "pair.right_id", "pair.weight")
            .count()
            .where("count = 2")
            .drop("count")
        )
        assignments.append(mutual_best)
        pairs = materialize(_filter_unassigned(pairs, mutual_best))
    return reduce(DataFrame.unionByName, assignments)


def _assign_block_pairs(
    blocks: PairBlocks, weight: int, assigned: DataFrame
) -> DataFrame:
    """Extend `assigned` until no block of this weight has unassigned ids on both sides.

    The sides alternate as the source. Each source group proposes its unassigned ids to one target group.
    Proposals and target ids are then matched by position, which exhausts at least one of the two.
    """
    members = {"left": blocks.left_members, "right": blocks.right_members}
    active_blocks = blocks.weights.where(F.col("weight") == weight)
    for iteration in count():
        unassigned = {
            side: _filter_unassigned(ids, assigned) for side, ids in members.items()
        }
        for side, ids in unassigned.items():
            active_blocks = join_aggregate(
                active_blocks,
                ids.select(f"{side}_group").distinct(),
                [f"{side}_group"],
                "semi",
            )
        active_blocks = materialize(active_blocks)
        if active_blocks.isEmpty():
            return assigned
        source, target = ("left", "right") if iteration % 2 == 0 else ("right", "left")
        source_group = f"{source}_group"
        target_group = f"{target}_group"
        group_pairs = active_blocks.groupBy(source_group).agg(
            F.min_by(target_group, F.xxhash64(source_group, target_group)).alias(
                target_group
            )
        )
        proposals = with_group_positions(
            join_aggregate(unassigned[source], group_pairs, [source_group]),
            target_group,
            f"{source}_id",
            "place",
        )
        target_ids = with_group_positions(
            unassigned[target], target_group, f"{target}_id", "place"
        )
        matched = proposals.join(target_ids, [target_group, "place"]).select(
            "left_id", "right_id", F.lit(weight).alias("weight")
        )
        assigned = materialize(assigned.unionByName(matched))


def _filter_unassigned(df: DataFrame, assigned: DataFrame) -> DataFrame:
    unassigned = df
    for id_col in ("left_id", "right_id"):
        if id_col in df.columns:
            unassigned = unassigned.join(assigned.select(id_col), id_col, "anti")
    return unassigned.select(*df.columns)
