"""Product recommendations using item-to-item collaborative filtering."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.invoice_fields import has_customer, has_timestamp, is_sale
from tillworks.operators.cooccurrence import top_cooccurring_items
from tillworks.operators.ordering import with_positions
from tillworks.operators.skew import task_count
from tillworks.sales.cleaning import invoice_date
from tillworks.sources.warehouse import materialize

# Probabilities are stored as fixed-point integers so that their sums do not depend on summation order.
_PROBABILITY_SCALE = 10**9


def split_purchases(lines: DataFrame, holdout_days: int) -> tuple[DataFrame, DataFrame]:
    """Split known customers' purchases into train and test sets, holding out the last `holdout_days` days."""
    sales = lines.where(
        has_customer() & has_timestamp() & is_sale() & F.col("stockcode").isNotNull()
    )
    purchases = sales.select("customerid", "stockcode", invoice_date())
    max_date = purchases.agg(F.max("invoice_date")).first()[0]
    is_train = F.datediff(F.lit(max_date).cast("date"), "invoice_date") >= holdout_days
    return purchases.where(is_train), purchases.where(~is_train)


def recommend_products(
    purchases: DataFrame, top_n: int = 10, neighbours: int | None = 15
) -> DataFrame:
    """Recommend to each customer the `top_n` products in `purchases` that they have not bought.

    Item similarity is the transition probability from one product to another through a random buyer, so a wholesaler
    who buys everything contributes little to any one pair. A candidate's score is its total similarity over the
    customer's products; popularity breaks ties and pads short lists. Only the `neighbours` most similar items per
    product are used, or all if it is None, because the long tail of weak similarities mostly reflects popularity.
    """
    interactions = materialize(
        purchases.selectExpr("customerid AS basket", "stockcode AS item").distinct()
    )
    products = with_positions(
        interactions.groupBy("item").count(), [F.desc("count"), "item"], "place"
    )
    popularity_ranks = products.select("item", "place")
    similarities = materialize(
        top_cooccurring_items(
            interactions,
            top=neighbours,
            basket_weight=lambda size: F.ceil(_PROBABILITY_SCALE / size),
        )
        .join(products.select("item", "count"), "item")
        .join(popularity_ranks.withColumnRenamed("item", "companion"), "companion")
        .selectExpr("item", "place", "shared div count AS score")
    )

    # Repartition by customer first to avoid shuffling the much larger candidate set.
    interactions = interactions.repartition(
        task_count(purchases.sparkSession), "basket"
    )
    candidates = interactions.join(similarities, "item").selectExpr(
        "basket", "place", "score", "false AS owned"
    )
    purchased_items = interactions.join(popularity_ranks, "item").selectExpr(
        "basket", "place", "0", "true"
    )
    # Take the count + top_n most popular products, so enough remain after excluding the customer's purchases.
    popular_items = (
        interactions.groupBy("basket")
        .count()
        .selectExpr(
            "basket", f"explode(sequence(0, count + {top_n} - 1))", "0", "false"
        )
    )
    rank_window = Window.partitionBy("basket").orderBy(F.desc("score"), "place")
    return (
        candidates.union(purchased_items)
        .union(popular_items)
        .groupBy("basket", "place")
        .agg(F.sum("score").alias("score"), F.bool_or("owned").alias("owned"))
        .where("NOT owned")
        .withColumn("offer_rank", F.row_number().over(rank_window))
        .where(F.col("offer_rank") <= top_n)
        .join(popularity_ranks, "place")
        .selectExpr("basket AS customerid", "offer_rank", "item AS stockcode")
    )
