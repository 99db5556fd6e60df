"""Level-wise mining of frequent itemsets of any size, using joins and aggregations."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.cooccurrence import top_cooccurring_items
from tillworks.operators.skew import join_aggregate, task_count
from tillworks.sources.files import for_all_cores
from tillworks.sources.warehouse import materialize


def frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Find all itemsets of size two or more in at least `min_baskets` baskets, as sorted `items` and a `baskets` count.

    `basket_items` holds distinct (basket, item) rows. Itemsets larger than pairs are mined from projections: a
    frequent `prefix` and the `tail` of a basket's later items that extend it to another frequent itemset.
    Tails shrink quickly and identical ones are merged, so neither large baskets nor common itemsets overload a task.
    """
    pairs = top_cooccurring_items(basket_items, min_shared=min_baskets).where(
        "item < companion"
    )
    level = materialize(
        pairs.selectExpr(
            "array(item) AS prefix", "companion AS item", "shared AS baskets"
        )
    )
    levels = [level]

    paired_items = level.select(
        F.explode(F.array_append("prefix", F.col("item"))).alias("item")
    ).distinct()
    projections = (
        join_aggregate(basket_items, paired_items, ["item"], "semi")
        .repartition(task_count(basket_items.sparkSession), "basket")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("tail"))
        .selectExpr("cast(array() AS array<string>) AS prefix", "tail", "1L AS baskets")
        .where(F.size("tail") > 2)
    )
    while True:
        projections = for_all_cores(
            materialize(_prune_infrequent(_extend_prefixes(projections), level))
        )
        level = materialize(
            _extend_prefixes(projections)
            .withColumn("item", F.explode("tail"))
            .groupBy("prefix", "item")
            .agg(F.sum("baskets").alias("baskets"))
            .where(F.col("baskets") >= min_baskets)
        )
        if level.isEmpty():
            itemsets = reduce(DataFrame.unionByName, levels)
            return itemsets.select(
                F.array_append("prefix", F.col("item")).alias("items"), "baskets"
            )
        levels.append(level)


def _extend_prefixes(projections: DataFrame) -> DataFrame:
    """Emit a row for each tail item but the last, appending it to the prefix and keeping later items as the tail."""
    exploded = projections.selectExpr(
        "*", "posexplode(slice(tail, 1, size(tail) - 1)) AS (place, item)"
    )
    return exploded.selectExpr(
        "array_append(prefix, item) AS prefix",
        "slice(tail, place + 2, size(tail)) AS tail",
        "baskets",
    )


def _prune_infrequent(projections: DataFrame, level: DataFrame) -> DataFrame:
    """Prune each tail to the frequent extensions of its prefix. At least two are needed to form a larger itemset."""
    extensions = (
        level.groupBy("prefix")
        .agg(F.collect_list("item").alias("frequent"))
        .where("size(frequent) > 1")
    )
    return (
        join_aggregate(projections.where("size(tail) > 1"), extensions, ["prefix"])
        .groupBy("prefix", F.array_intersect("tail", "frequent").alias("tail"))
        .agg(F.sum("baskets").alias("baskets"))
        .where("size(tail) > 1")
    )
