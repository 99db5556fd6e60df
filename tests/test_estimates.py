"""Tests that sketch-based sales estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from tests.support import sql_rows
from tillworks.queries import sales_analysis
from tillworks.queries.sales_analysis_sql import KNOWN_CUSTOMER
from tillworks.sales import estimates


def test_distinct_customers_per_period(spark, any_data):
    visits_sql = f"SELECT invoicedate::DATE, customerid FROM invoice_lines WHERE {KNOWN_CUSTOMER} AND invoicedate NOTNULL"
    customers_by_period = {}
    for day, customer_id in sql_rows(visits_sql, any_data):
        for period in (("day", day), ("month", day.replace(day=1)), ("all", None)):
            customers_by_period.setdefault(period, set()).add(customer_id)
    estimated_counts = {
        row[:2]: row.customer_count
        for row in sales_analysis.approx_daily_customers(spark, any_data).collect()
    }
    assert estimated_counts == pytest.approx(
        {period: len(ids) for period, ids in customers_by_period.items()},
        rel=0.05,
        abs=2,
    )


def test_daily_sketch_size_is_bounded_at_high_cardinality(spark):
    lines_df = spark.range(1, 500_001).selectExpr(
        "double(id) AS customerid", "timestamp_ntz'2024-01-05' AS invoicedate"
    )
    sketches_df = estimates.daily_customer_sketches(lines_df)
    assert len(sketches_df.first().customers) < 20_000
    estimated_counts = {
        row.period_start: row.customer_count
        for row in estimates.customers_per_period(sketches_df).collect()
    }
    assert estimated_counts == pytest.approx(
        dict.fromkeys([date(2024, 1, 5), date(2024, 1, 1), None], 500_000), rel=0.03
    )


def test_quantity_quantiles(spark, any_data):
    quantities_sql = "SELECT coalesce(country, 'NOVALUE'), list(quantity ORDER BY quantity) FROM invoice_lines WHERE quantity > 0"
    quantities = dict(sql_rows(f"{quantities_sql} GROUP BY 1", any_data))
    rows = sales_analysis.approx_quantity_quantiles(spark, any_data).collect()
    assert sorted(row[:2] for row in rows) == [
        (country, p) for country in sorted(quantities) for p in (50, 90, 99)
    ]
    for country, percentile, quantity, line_count in rows:
        values = quantities[country]
        assert line_count == len(values) and quantity in values
        assert bisect_right(values, quantity) >= (percentile - 1) / 100 * line_count
        assert bisect_left(values, quantity) <= (percentile + 1) / 100 * line_count


def assert_frequency_estimates(estimated_counts, exact_counts):
    line_count = sum(exact_counts.values())
    assert {
        code for code, count in exact_counts.items() if count >= 0.002 * line_count
    } <= estimated_counts.keys()
    for code, estimate in estimated_counts.items():
        assert exact_counts[code] >= 0.0015 * line_count
        assert abs(estimate - exact_counts[code]) <= 0.0005 * line_count


def test_frequent_products(spark, any_data):
    exact_counts = sql_rows(
        "SELECT stockcode, count(*) FROM invoice_lines WHERE stockcode NOTNULL GROUP BY 1",
        any_data,
    )
    assert_frequency_estimates(
        dict(sales_analysis.approx_frequent_products(spark, any_data).collect()),
        dict(exact_counts),
    )


def test_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    zipf_expr = "floor(exp(16 * pmod(xxhash64(id), 1000003) / 1000003))"
    lines_df = spark.range(400_000).selectExpr(f"string({zipf_expr}) AS stockcode")
    exact_counts = dict(lines_df.groupBy("stockcode").count().collect())
    assert len(exact_counts) > 100_000
    assert_frequency_estimates(
        dict(estimates.frequent_products(lines_df).collect()), exact_counts
    )
