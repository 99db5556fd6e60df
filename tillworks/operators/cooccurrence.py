"""Exact co-occurrence counts for items in baskets.

Items get sequential ids, and large baskets are split into blocks by id range. Block pairs are distributed across
tasks, which stream item pairs directly into Spark's partial aggregation. This bounds arrays to one block, spreads
a very large basket over many tasks, and shuffles partial counts instead of raw pairs.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.operators.ordering import with_positions
from tillworks.operators.skew import join_aggregate, task_count
from tillworks.sources.warehouse import materialize

BLOCK_ITEMS = 256


def top_cooccurring_items(
    basket_items: DataFrame,
    top: int | None = None,
    min_shared: int = 1,
    basket_weight: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Compute (item, companion, shared) from distinct (basket, item) rows, which are read more than once.

    `shared` counts the baskets containing both items, or sums the integer `basket_weight` of their sizes.
    If `top` is set, keep that many companions per item, ordered by descending `shared` then name, and add a `rank`.
    """
    item_ids = materialize(
        with_positions(basket_items.select("item").distinct(), ["item"], "number")
    )
    symmetric_pairs_sql = (
        "inline(array((low, high), (high AS low, low AS high))) AS (one, other)"
    )
    counts = (
        generate_basket_pairs(
            join_aggregate(basket_items, item_ids, ["item"]), basket_weight
        )
        .groupBy("pair")
        .agg(F.sum("weight").alias("shared"))
        .where(F.col("shared") >= min_shared)
        .selectExpr(
            "shiftright(pair, 32) AS low", "pair & 4294967295 AS high", "shared"
        )
        .selectExpr(symmetric_pairs_sql, "shared")
    )
    if top is not None:
        rank_window = Window.partitionBy("one").orderBy(F.desc("shared"), "other")
        counts = counts.withColumn("rank", F.row_number().over(rank_window)).where(
            F.col("rank") <= top
        )
    decoded = counts.join(item_ids.toDF("item", "one"), "one").join(
        item_ids.toDF("companion", "other"), "other"
    )
    return decoded.select("item", "companion", *counts.columns[2:])


def generate_basket_pairs(
    basket_items: DataFrame, basket_weight: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Generate a (pair, weight) row for each item pair in each basket, from (basket, number) rows.

    `pair` packs both item ids, with the smaller in the high bits. A basket that fits in one block is not split.
    For larger baskets, each block pair is assigned to a partition independently.
    """
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    block_id = F.when(
        F.col("size") > BLOCK_ITEMS, F.expr(f"number div {BLOCK_ITEMS}")
    ).otherwise(-1)
    blocks = materialize(
        join_aggregate(basket_items, basket_sizes.where("size > 1"), ["basket"])
        .groupBy("basket", "size", block_id.alias("block"))
        .agg(F.collect_list("number").alias("numbers"))
    )
    small_baskets = blocks.where("block < 0").selectExpr(
        "size", "numbers", "numbers AS others", "xxhash64(basket) AS lane"
    )
    split_blocks = blocks.where("block >= 0")
    block_pairs = (
        split_blocks.join(
            split_blocks.selectExpr(
                "basket", "block AS other_block", "numbers AS others"
            ),
            "basket",
        )
        .where("block <= other_block")
        .selectExpr(
            "size", "numbers", "others", "xxhash64(basket, block, other_block) AS lane"
        )
    )
    weight = basket_weight(F.col("size")) if basket_weight else F.lit(1)
    return (
        small_baskets.union(block_pairs)
        .repartition(task_count(basket_items.sparkSession), "lane")
        .select(
            weight.cast("bigint").alias("weight"),
            "others",
            F.explode("numbers").alias("low"),
        )
        .select("weight", "low", F.explode("others").alias("high"))
        .where("low < high")
        .selectExpr("shiftleft(low, 32) | high AS pair", "weight")
    )
