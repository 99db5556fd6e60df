"""DuckDB reference SQL for testing the exact `sales_analysis` reports."""

from tillworks.queries.sales_etl_sql import PRICE

KNOWN_CUSTOMER = "customerid <> 0 AND NOT isnan(customerid)"

_AMOUNT = f"{PRICE} * coalesce(quantity, 0)"
_TOTALS = f"coalesce(sum(quantity), 0)::BIGINT AS items_sold, sum({_AMOUNT})::DOUBLE AS revenue"
_BASKETS = """
SELECT DISTINCT invoiceno, stockcode FROM invoice_lines
WHERE invoiceno <> 0 AND stockcode IS NOT NULL AND quantity > 0
"""

MONTHLY_COLOR_REVENUE = f"""
SELECT date_trunc('month', invoicedate)::DATE AS invoice_month,
    coalesce([upper(word) FOR word IN regexp_extract_all(description, '[A-Za-z]+')
              IF upper(word) IN ('BLACK', 'WHITE', 'RED', 'GREEN', 'BLUE', 'PINK', 'GREY')][1],
             'NOCOLOR') AS product_color,
    {_TOTALS}
FROM invoice_lines GROUP BY 1, 2
"""

LATE_TOTALS = f"""
SELECT allowed_days, count(*) FILTER (late) AS late_lines,
    coalesce(sum(quantity) FILTER (late), 0)::BIGINT AS late_items,
    (sum({_AMOUNT}) FILTER (late))::DOUBLE AS late_revenue, late_lines / count(*) AS late_share
FROM (
    SELECT *, arrived_at >= invoicedate::DATE + 1 + allowed_days AS late
    FROM (SELECT *, unnest([0, 1, 2, 3, 5, 7, 14]) AS allowed_days FROM invoice_arrivals WHERE invoicedate IS NOT NULL))
GROUP BY allowed_days
"""

CALENDAR_TOTALS = f"""
SELECT CASE grouping(invoiceyear, invoicemonth, invoiceday)
        WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS period_level,
    invoiceyear, invoicemonth, invoiceday, count(*) AS line_count, {_TOTALS}
FROM (
    SELECT *, year(invoicedate)::INTEGER AS invoiceyear, month(invoicedate)::INTEGER AS invoicemonth,
        day(invoicedate)::INTEGER AS invoiceday
    FROM invoice_lines WHERE invoicedate IS NOT NULL)
GROUP BY ROLLUP (invoiceyear, invoicemonth, invoiceday) HAVING count(*) > 0
"""

REVENUE_TREND = f"""
SELECT country, invoice_date, amount::DOUBLE AS revenue,
    (sum(amount) OVER (in_time RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW))::DOUBLE
        AS revenue_7_days,
    (sum(amount) OVER in_time)::DOUBLE AS revenue_to_date
FROM (
    SELECT coalesce(country, 'NOVALUE') AS country, invoicedate::DATE AS invoice_date,
        coalesce(sum({_AMOUNT}), 0) AS amount
    FROM invoice_lines WHERE invoicedate IS NOT NULL GROUP BY 1, 2)
WINDOW in_time AS (PARTITION BY country ORDER BY invoice_date)
"""

INVOICE_TOTALS = f"""
SELECT invoiceno, min(invoicedate) AS invoicedate, count(*) AS line_count,
    count(DISTINCT stockcode) AS product_count, {_TOTALS}
FROM invoice_lines WHERE invoiceno <> 0 GROUP BY 1
"""

RUNNING_MAX = f"""
SELECT customerid, invoicedate, invoiceno, stockcode, coalesce(quantity, 0) AS quantity,
    max(coalesce(quantity, 0)) OVER (PARTITION BY customerid ORDER BY invoicedate) AS running_max_quantity
FROM invoice_lines WHERE {KNOWN_CUSTOMER} AND invoicedate IS NOT NULL
"""

TOP_PURCHASES = f"""
SELECT customerid, invoiceno, stockcode, invoicedate, quantity,
    (rank() OVER (PARTITION BY customerid ORDER BY quantity DESC))::INTEGER AS quantityrank
FROM invoice_lines WHERE {KNOWN_CUSTOMER} AND quantity > 0 QUALIFY quantityrank <= 3
"""

PEAK_SPEND_DAYS = f"""
SELECT customerid, invoice_date, spend::DOUBLE AS day_spend, line_count
FROM (
    SELECT customerid, invoicedate::DATE AS invoice_date, sum({_AMOUNT}) AS spend, count(*) AS line_count
    FROM invoice_lines WHERE {KNOWN_CUSTOMER} AND invoicedate IS NOT NULL AND {PRICE} IS NOT NULL
    GROUP BY 1, 2)
QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY spend DESC, invoice_date) = 1
"""

CUSTOMER_VALUES = f"""
SELECT customerid, first_date, last_date, (max(last_date) OVER () - last_date)::INTEGER AS recency_days,
    invoice_count, amount::DOUBLE AS revenue, rank() OVER (ORDER BY amount DESC) AS revenue_rank
FROM (
    SELECT customerid, min(invoicedate)::DATE AS first_date, max(invoicedate)::DATE AS last_date,
        count(DISTINCT nullif(invoiceno, 0)) AS invoice_count, coalesce(sum({_AMOUNT}), 0) AS amount
    FROM invoice_lines WHERE {KNOWN_CUSTOMER} AND invoicedate IS NOT NULL GROUP BY 1)
"""

BEST_SELLERS = """
SELECT *, (rank() OVER (PARTITION BY country ORDER BY total_quantity DESC))::INTEGER AS quantity_rank
FROM (
    SELECT coalesce(country, 'NOVALUE') AS country, stockcode,
        coalesce(sum(quantity), 0)::BIGINT AS total_quantity
    FROM invoice_lines WHERE stockcode IS NOT NULL GROUP BY 1, 2)
QUALIFY quantity_rank <= 5
"""

RETURN_RATES = """
WITH descriptions AS (
    SELECT stockcode, description FROM invoice_lines WHERE description IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY stockcode ORDER BY count(*) DESC, description) = 1
), units AS (
    SELECT stockcode, coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_sold,
        coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS units_returned
    FROM invoice_lines WHERE stockcode IS NOT NULL GROUP BY 1)
SELECT stockcode, description, units_sold, units_returned,
    units_returned / nullif(units_sold, 0) AS return_rate
FROM units LEFT JOIN descriptions USING (stockcode)
"""

BOUGHT_TOGETHER = f"""
WITH baskets AS (SELECT *, count(*) OVER (PARTITION BY stockcode) AS holding FROM ({_BASKETS}))
SELECT a.stockcode,
    (row_number() OVER (PARTITION BY a.stockcode ORDER BY count(*) DESC, b.stockcode))::INTEGER
        AS companion_rank,
    b.stockcode AS companion, count(*) AS shared_baskets, count(*) / max(a.holding) AS confidence
FROM baskets a JOIN baskets b ON a.invoiceno = b.invoiceno AND a.stockcode <> b.stockcode
GROUP BY a.stockcode, b.stockcode QUALIFY companion_rank <= 5
"""

FREQUENT_ITEMSETS = f"""
WITH RECURSIVE baskets AS ({_BASKETS}),
found AS (
    SELECT invoiceno, [stockcode] AS codes FROM baskets
    UNION ALL
    SELECT invoiceno, grown FROM (
        SELECT f.invoiceno, list_append(f.codes, b.stockcode) AS grown
        FROM found f JOIN baskets b ON f.invoiceno = b.invoiceno AND b.stockcode > f.codes[-1])
    QUALIFY count(*) OVER (PARTITION BY grown)
        >= (SELECT greatest(3, count(DISTINCT invoiceno) / 2000) FROM baskets))
SELECT array_to_string(codes, ',') AS stockcodes, len(codes)::INTEGER AS set_size, count(*) AS basket_count
FROM found WHERE len(codes) > 1 GROUP BY codes
"""

COHORT_RETENTION = f"""
WITH purchases AS (
    SELECT customerid, quantity, date_trunc('month', invoicedate)::DATE AS month,
        min(date_trunc('month', invoicedate)::DATE) OVER (PARTITION BY customerid) AS cohort_month
    FROM invoice_lines WHERE {KNOWN_CUSTOMER} AND invoicedate IS NOT NULL AND quantity > 0
), calendar AS (
    SELECT cohort_month, count(DISTINCT customerid) AS cohort_size,
        unnest(range(date_diff('month', cohort_month, (SELECT max(month) FROM purchases)) + 1))::INT AS months_since
    FROM purchases GROUP BY cohort_month
)
SELECT calendar.cohort_month, months_since, cohort_size, count(DISTINCT customerid) AS active_customers,
    coalesce(sum(quantity), 0)::BIGINT AS items_sold, count(DISTINCT customerid) / cohort_size AS retention
FROM calendar LEFT JOIN purchases
    ON purchases.cohort_month = calendar.cohort_month
    AND date_diff('month', purchases.cohort_month, month) = months_since
GROUP BY 1, 2, 3
"""

RETURNS_WITH_PURCHASES = f"""
WITH dealings AS MATERIALIZED (
    SELECT row_number() OVER () AS line, * FROM invoice_lines
    WHERE {KNOWN_CUSTOMER} AND invoicedate IS NOT NULL AND stockcode IS NOT NULL
)
SELECT back.customerid, back.stockcode, back.invoicedate AS returned_at, -back.quantity::BIGINT AS units_returned,
    bought.invoiceno AS purchase_invoiceno, bought.invoicedate AS purchased_at, bought.quantity AS units_purchased,
    (back.invoicedate::DATE - bought.invoicedate::DATE)::INT AS days_kept
FROM dealings back LEFT JOIN dealings bought
    ON bought.customerid = back.customerid AND bought.stockcode = back.stockcode
    AND bought.quantity > 0 AND bought.invoicedate <= back.invoicedate
WHERE back.quantity < 0
QUALIFY row_number() OVER (
    PARTITION BY back.line ORDER BY bought.invoicedate DESC, bought.quantity DESC, bought.invoiceno NULLS LAST) = 1
"""
