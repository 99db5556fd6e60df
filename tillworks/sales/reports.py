"""Sales aggregates by day, country and colour. All accept raw or cleaned invoice lines and do not deduplicate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.colors import BASIC_PALETTE, color_anywhere, color_word
from tillworks.functions.columns import safe_divide
from tillworks.functions.dates import DAY_COLUMNS, extract_date_parts, month_start
from tillworks.functions.invoice_fields import has_customer, has_timestamp
from tillworks.functions.money import (
    money_to_double,
    money_or_zero,
    total_amount,
    total_items,
    total_money,
    total_price,
)
from tillworks.sales.cleaning import country, invoice_date


def daily_totals(lines_df: DataFrame) -> DataFrame:
    """Aggregate net items and revenue per day, grouping undated lines under a null date. Supports streaming.

    The revenue column is named `gross_profit` to match the target database table.
    """
    return lines_df.groupBy(invoice_date()).agg(
        _items_sold(), _revenue().alias("gross_profit")
    )


def color_spend(
    lines_df: DataFrame, palette: Sequence[str] = BASIC_PALETTE
) -> DataFrame:
    """Aggregate net units, the unweighted sum of unit prices, and their ratio per country and colour.

    Supports streaming.
    """
    return (
        lines_df.groupBy(
            country(), color_anywhere("description", palette).alias("product_color")
        )
        .agg(
            total_items().alias("total_quantity"),
            money_to_double(total_price()).alias("total_price"),
        )
        .withColumn("avg_spent", safe_divide("total_price", "total_quantity"))
    )


def monthly_color_totals(lines_df: DataFrame, palette: Sequence[str]) -> DataFrame:
    """Aggregate items and revenue per month and colour, matching colours as whole words only."""
    return lines_df.groupBy(
        month_start("invoicedate").alias("invoice_month"),
        color_word("description", palette).alias("product_color"),
    ).agg(_items_sold(), _revenue().alias("revenue"))


def monthly_country_totals(lines_df: DataFrame) -> DataFrame:
    """Aggregate distinct known customers, items and revenue per country and month."""
    return lines_df.groupBy(
        country(), month_start("invoicedate").alias("invoice_month")
    ).agg(
        F.count_distinct(F.when(has_customer(), F.col("customerid"))).alias(
            "customer_count"
        ),
        _items_sold(),
        _revenue().alias("revenue"),
    )


def calendar_totals(lines_df: DataFrame) -> DataFrame:
    """Aggregate dated lines per day, then roll up to monthly, yearly and grand totals."""
    daily_df = (
        lines_df.where(has_timestamp())
        .groupBy(invoice_date())
        .agg(
            F.count("*").alias("line_count"),
            _items_sold(),
            total_amount().alias("revenue"),
        )
        .withColumns(extract_date_parts("invoice_date"))
    )
    period_level = F.get(
        F.lit(["day", "month", "year", "all"]), F.bit_count(F.grouping_id())
    )
    return (
        daily_df.rollup(*DAY_COLUMNS)
        .agg(
            period_level.alias("period_level"),
            F.sum("line_count").alias("line_count"),
            F.sum("items_sold").alias("items_sold"),
            money_to_double(total_money("revenue")).alias("revenue"),
        )
        .select("period_level", *DAY_COLUMNS, "line_count", "items_sold", "revenue")
    )


def revenue_trend(lines_df: DataFrame) -> DataFrame:
    """Compute daily, rolling seven-calendar-day and cumulative revenue per country."""
    daily_df = (
        lines_df.where(has_timestamp())
        .groupBy(country(), invoice_date())
        .agg(money_or_zero(total_amount()).alias("amount"))
    )
    date_window = Window.partitionBy("country").orderBy(F.unix_date("invoice_date"))
    return daily_df.select(
        "country",
        "invoice_date",
        money_to_double(F.col("amount")).alias("revenue"),
        money_to_double(total_money("amount", date_window.rangeBetween(-6, 0))).alias(
            "revenue_7_days"
        ),
        money_to_double(total_money("amount", date_window)).alias("revenue_to_date"),
    )


def late_totals(arrivals_df: DataFrame, allowed_days: Sequence[int]) -> DataFrame:
    """Aggregate late-arriving lines for each lateness threshold in `allowed_days`.

    A line is late if `arrived_at` is at least that many days after the end of its invoice date.
    `late_share` is the fraction of dated lines that are late. The result is empty if there are no dated lines.
    """
    days_late = F.datediff(
        F.col("arrived_at").cast("date"), F.col("invoicedate").cast("date")
    )
    is_late = F.col("days_late") > F.col("allowed_days")
    return (
        arrivals_df.where(has_timestamp())
        .groupBy(days_late.alias("days_late"))
        .agg(F.count("*").alias("lines"), _items_sold(), total_amount().alias("amount"))
        .withColumn(
            "allowed_days",
            F.explode(F.lit(sorted(set(allowed_days))).cast("array<int>")),
        )
        .withColumn("amount", F.when(is_late, F.col("amount")))
        .groupBy("allowed_days")
        .agg(
            F.sum(F.when(is_late, F.col("lines")).otherwise(0)).alias("late_lines"),
            total_items(F.when(is_late, F.col("items_sold"))).alias("late_items"),
            money_to_double(total_money("amount")).alias("late_revenue"),
            F.sum("lines").alias("all_lines"),
        )
        .withColumn("late_share", safe_divide("late_lines", "all_lines"))
        .drop("all_lines")
    )


def _items_sold() -> Column:
    return total_items().alias("items_sold")


def _revenue() -> Column:
    return money_to_double(total_amount())
