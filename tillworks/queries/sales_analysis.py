"""Invoice line reports by time period, customer and product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.colors import BASIC_PALETTE
from tillworks.queries.inputs import read_lines
from tillworks.sales import customers, estimates, loyalty, products, reports
from tillworks.sources.files import export, read_dataset
from tillworks.sources.warehouse import Warehouse

WIDE_PALETTE = (*BASIC_PALETTE, "PINK", "GREY")


def monthly_color_revenue(
    spark: SparkSession, data_dir: str, palette: Sequence[str] = WIDE_PALETTE
) -> DataFrame:
    """Aggregate items sold and revenue by month and colour, matching palette colours as whole words."""
    return reports.monthly_color_totals(read_lines(spark, data_dir), palette)


def sales_calendar_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up line count, items sold and revenue by day, month and year, with a grand total."""
    return reports.calendar_totals(read_lines(spark, data_dir))


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per country with rolling 7-day and cumulative totals."""
    return reports.revenue_trend(read_lines(spark, data_dir))


def arrival_lateness(
    spark: SparkSession,
    data_dir: str,
    allowed_days: Sequence[int] = (0, 1, 2, 3, 5, 7, 14),
) -> DataFrame:
    """Report the lines, items and revenue each `allowed_days` threshold would drop, for tuning allowed lateness."""
    return reports.late_totals(
        read_dataset(spark, data_dir, "invoice_arrivals"), allowed_days
    )


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per invoice with its date, revenue, and line, product and item counts."""
    return customers.invoice_summaries(read_lines(spark, data_dir))


def customer_running_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known customer's invoice lines with the running maximum quantity."""
    return customers.running_max_quantity(read_lines(spark, data_dir))


def customer_top_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known customer's top three purchases by quantity, including ties."""
    return customers.top_purchases(read_lines(spark, data_dir))


def customer_peak_spend_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day with the highest spend for each known customer."""
    return customers.peak_spend_day(read_lines(spark, data_dir))


def customer_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary value (RFM) per known customer, ranked by revenue."""
    return customers.value_summary(read_lines(spark, data_dir))


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top five products by net quantity, including ties."""
    return products.best_sellers(read_lines(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts of known customers, grouped by first purchase month."""
    return loyalty.cohort_retention(read_lines(spark, data_dir))


def returns_to_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return by a known customer to its most likely original purchase, with the days between them."""
    return loyalty.match_returns_to_purchases(read_lines(spark, data_dir))


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report units sold, units returned and return rate per product, since net totals hide returns."""
    return products.return_rates(read_lines(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top five co-purchased products by number of shared invoices."""
    return products.bought_together(read_lines(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of products, with no maximum size, treating each invoice as a basket."""
    return products.frequent_sets(read_lines(spark, data_dir))


def approx_daily_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct customers per day, per month and overall."""
    sketches_path = (warehouse or Warehouse.fresh(spark, "daily_customers")).path(
        "customer_sketches"
    )
    sketches_df = export(
        estimates.daily_customer_sketches(read_lines(spark, data_dir)),
        sketches_path,
        "parquet",
    )
    return estimates.customers_per_period(sketches_df)


def approx_quantity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of quantity sold per country."""
    return estimates.quantity_quantiles(read_lines(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that appear on at least 0.2% of invoice lines, with their line counts."""
    return estimates.frequent_products(read_lines(spark, data_dir))
