"""Forecasts of daily items sold per country, based on day-of-week averages."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.invoice_fields import has_timestamp
from tillworks.functions.money import total_items
from tillworks.sales.cleaning import country, invoice_date
from tillworks.sources.warehouse import materialize


def daily_items(lines: DataFrame) -> DataFrame:
    """Aggregate net items sold by country and date. Dates without invoice lines are omitted."""
    return (
        lines.where(has_timestamp())
        .groupBy(country(), invoice_date())
        .agg(total_items().alias("items_sold"))
    )


def forecast_items(
    daily_sales: DataFrame, train_start: date, train_end: date, horizon: int = 14
) -> DataFrame:
    """Forecast the `horizon` days after `train_end` from the `daily_items` rows of `train_start` to `train_end`.

    The forecast is the country's mean for that day of the week, counting days without invoice lines as 0.
    """
    num_days = (train_end - train_start).days + 1
    days_ago = F.datediff(F.lit(train_end), "invoice_date")
    weekday_offset = F.pmod(days_ago, F.lit(7))

    def weekday_mean(offset: int) -> Column:
        weekday_count = max(1, len(range(offset, num_days, 7)))
        return (
            total_items(F.when(weekday_offset == offset, F.col("items_sold")))
            / weekday_count
        )

    forecast_dates = F.sequence(
        F.lit(train_end + timedelta(1)), F.lit(train_end + timedelta(horizon))
    )
    return (
        daily_sales.where(days_ago.between(0, num_days - 1))
        .groupBy("country")
        .agg(F.array(*map(weekday_mean, range(7))).alias("means"))
        .withColumn("invoice_date", F.explode(forecast_dates))
        .select(
            "country", "invoice_date", F.get("means", weekday_offset).alias("forecast")
        )
    )


def backtest(lines: DataFrame, horizon: int = 14) -> DataFrame:
    """Hold out the last `horizon` days and return each country's actual and forecast items sold for them."""
    daily_sales = materialize(daily_items(lines))
    min_date, max_date = daily_sales.agg(
        F.min("invoice_date"), F.max("invoice_date")
    ).first()
    if max_date is None:
        return daily_sales.withColumn("forecast", F.lit(0.0))
    return (
        forecast_items(daily_sales, min_date, max_date - timedelta(horizon), horizon)
        .join(daily_sales, ["country", "invoice_date"], "left")
        .select(
            "country",
            "invoice_date",
            F.coalesce("items_sold", F.lit(0)).alias("items_sold"),
            "forecast",
        )
    )
