"""Post-purchase customer analysis: cohort retention and product returns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.columns import safe_divide
from tillworks.functions.dates import month_start
from tillworks.functions.invoice_fields import has_customer, has_timestamp, is_sale
from tillworks.operators.ordering import with_running_max
from tillworks.operators.skew import join_aggregate
from tillworks.sources.warehouse import checkpoint


def cohort_retention(lines_df: DataFrame) -> DataFrame:
    """Compute monthly retention of known customers by first purchase month, through the latest month with sales.

    Months with no active customers are included. Lines are pre-aggregated by customer and month, so each window
    partition holds at most one row per month.
    """
    first_month = F.min("month").over(Window.partitionBy("customerid"))
    activity_df = checkpoint(
        lines_df.where(has_customer() & has_timestamp() & is_sale())
        .groupBy("customerid", month_start("invoicedate").alias("month"))
        .agg(F.sum("quantity").alias("items"))
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("active_customers"), F.sum("items").alias("items_sold"))
    )
    calendar_df = (
        activity_df.where("month = cohort_month")
        .select("cohort_month", F.col("active_customers").alias("cohort_size"))
        .withColumn("latest", activity_df.agg(F.max("month")).scalar())
        .withColumn(
            "month", F.expr("explode(sequence(cohort_month, latest, INTERVAL 1 MONTH))")
        )
    )
    return (
        calendar_df.join(activity_df, ["cohort_month", "month"], "left")
        .fillna(0)
        .select(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
            "cohort_size",
            "active_customers",
            "items_sold",
            safe_divide("active_customers", "cohort_size").alias("retention"),
        )
    )


def match_returns_to_purchases(df: DataFrame) -> DataFrame:
    """Match each return by a known customer to their latest purchase of that product at or before the return.

    Unmatched returns have null purchase columns. Timestamp ties are broken by largest quantity, then lowest invoice
    number. The as-of join is implemented as a running maximum over purchases to avoid generating return-purchase pairs.
    """
    txns_df = df.where(
        has_customer()
        & has_timestamp()
        & F.col("stockcode").isNotNull()
        & (F.col("quantity") != 0)
    )
    txns_df = txns_df.selectExpr(
        "struct(customerid, stockcode) AS goods", "invoicedate", "quantity", "invoiceno"
    )
    return_keys_df = txns_df.where("quantity < 0").select("goods").distinct()
    # Bitwise NOT reverses the sort order of invoice numbers without overflow, and nulls still sort lowest.
    purchase = F.when(
        is_sale(),
        F.struct("invoicedate", "quantity", F.bitwise_not("invoiceno"), "invoiceno"),
    )
    history_df = checkpoint(
        join_aggregate(txns_df, return_keys_df, ["goods"], "semi").withColumn(
            "purchase", purchase
        )
    )
    return (
        with_running_max(history_df, "goods", "invoicedate", "purchase", "bought")
        .where("quantity < 0")
        .selectExpr(
            "goods.*",
            "invoicedate AS returned_at",
            "-bigint(quantity) AS units_returned",
            "bought.invoiceno AS purchase_invoiceno",
            "bought.invoicedate AS purchased_at",
            "bought.quantity AS units_purchased",
            "datediff(date(invoicedate), date(bought.invoicedate)) AS days_kept",
        )
    )
