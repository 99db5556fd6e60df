"""Approximate sales metrics computed from mergeable sketches of bounded size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.invoice_fields import has_customer, has_timestamp, is_sale
from tillworks.sales.cleaning import country, invoice_date
from tillworks.sources.warehouse import checkpoint


def daily_customer_sketches(lines_df: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of known customers per day, with 2^precision registers (0.8% error by default)."""
    customer_sketch = F.hll_sketch_agg(F.xxhash64("customerid"), precision).alias(
        "customers"
    )
    return (
        lines_df.where(has_customer() & has_timestamp())
        .groupBy(invoice_date())
        .agg(customer_sketch)
    )


def customers_per_period(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct customers per day, per month and overall by merging `daily_customer_sketches` output."""
    period_starts = {
        "day": F.col("invoice_date"),
        "month": F.trunc("invoice_date", "month"),
        "all": F.lit(None),
    }
    periods = [
        F.struct(
            F.lit(level).alias("period_level"), start.cast("date").alias("period_start")
        )
        for level, start in period_starts.items()
    ]
    return (
        sketches_df.select(F.inline(F.array(*periods)), "customers")
        .groupBy("period_level", "period_start")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customer_count")
        )
    )


def quantity_quantiles(
    lines_df: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of quantity sold per country, with a relative rank error of at most `rank_error`."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx(
        "quantity", probabilities, math.ceil(1 / rank_error)
    )
    return (
        lines_df.where(is_sale())
        .groupBy(country())
        .agg(quantiles.alias("quantity"), F.count("*").alias("line_count"))
        .withColumn("percentile", F.lit(list(percentiles)))
        .select(
            "country", F.inline(F.arrays_zip("percentile", "quantity")), "line_count"
        )
    )


def frequent_products(lines_df: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return the products that account for at least a `min_support` fraction of the lines with a stock code.

    Each task's partial counts per product are no larger than a sketch would be, and merge exactly and in parallel.
    """
    counts_df = checkpoint(
        lines_df.groupBy("stockcode")
        .agg(F.count("stockcode").alias("line_count"))
        .dropna()
    )
    return counts_df.where(
        F.col("line_count") / counts_df.agg(F.sum("line_count")).scalar() >= min_support
    )
