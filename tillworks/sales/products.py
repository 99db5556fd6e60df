"""Product-level sales metrics and market basket analysis."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.columns import safe_divide
from tillworks.functions.invoice_fields import has_invoice, is_sale
from tillworks.functions.money import total_items
from tillworks.operators.cooccurrence import top_cooccurring_items
from tillworks.operators.itemsets import frequent_itemsets
from tillworks.sales.cleaning import country
from tillworks.sources.warehouse import materialize


def best_sellers(lines_df: DataFrame, max_rank: int = 5) -> DataFrame:
    """Return each country's top products by net quantity, including ties."""
    rank_window = Window.partitionBy("country").orderBy(F.desc("total_quantity"))
    return (
        _filter_product_lines(lines_df)
        .groupBy(country(), "stockcode")
        .agg(total_items().alias("total_quantity"))
        .withColumn("quantity_rank", F.rank().over(rank_window))
        .where(F.col("quantity_rank") <= max_rank)
    )


def return_rates(lines_df: DataFrame) -> DataFrame:
    """Compute units sold, units returned or written off, and the return rate per product.

    Each product is labelled with its most frequent description.
    """
    quantity = F.col("quantity").cast("bigint")
    description_sort_key = F.when(
        F.col("description").isNotNull(), F.struct(-F.col("lines"), "description")
    )
    return (
        _filter_product_lines(lines_df)
        .groupBy("stockcode", "description")
        .agg(
            F.count("*").alias("lines"),
            F.sum(F.greatest(quantity, F.lit(0))).alias("sold"),
            F.sum(F.greatest(-quantity, F.lit(0))).alias("returned"),
        )
        .groupBy("stockcode")
        .agg(
            F.min(description_sort_key)["description"].alias("description"),
            F.sum("sold").alias("units_sold"),
            F.sum("returned").alias("units_returned"),
        )
        .withColumn("return_rate", safe_divide("units_returned", "units_sold"))
    )


def bought_together(lines_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each product's top co-occurring products, with confidence (the share of its baskets containing them)."""
    basket_items_df = _get_basket_items(lines_df)
    return (
        top_cooccurring_items(basket_items_df, top=top_n)
        .join(basket_items_df.groupBy("item").count(), "item")
        .select(
            F.col("item").alias("stockcode"),
            F.col("rank").alias("companion_rank"),
            "companion",
            F.col("shared").alias("shared_baskets"),
            safe_divide("shared", "count").alias("confidence"),
        )
    )


def frequent_sets(
    lines_df: DataFrame, min_baskets: int = 3, min_support: Fraction = Fraction(1, 2000)
) -> DataFrame:
    """Return itemsets of two or more products that meet both the `min_baskets` count and `min_support` fraction."""
    basket_items_df = _get_basket_items(lines_df)
    min_count = max(
        min_baskets,
        math.ceil(basket_items_df.select("basket").distinct().count() * min_support),
    )
    return frequent_itemsets(basket_items_df, min_count).select(
        F.array_join("items", ",").alias("stockcodes"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("basket_count"),
    )


def _filter_product_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.where(F.col("stockcode").isNotNull())


def _get_basket_items(lines_df: DataFrame) -> DataFrame:
    """Return distinct (basket, item) pairs, where a basket is the products sold under one invoice number."""
    sales_df = _filter_product_lines(lines_df).where(has_invoice() & is_sale())
    return materialize(
        sales_df.selectExpr("invoiceno AS basket", "stockcode AS item").distinct()
    )
