"""DuckDB reference SQL for testing the `sales_etl` jobs."""

from tillworks.functions.dates import ISO_PATTERN
from tillworks.functions.money import NUMBER_PATTERN

_QUOTED = r'"(?:[^"\\]|\\.)*"'

_SPLIT_LINES = rf"""
SELECT file_name, line_no, line_text, [
    nullif(CASE WHEN regexp_full_match(f[2:], '{_QUOTED}') THEN regexp_replace(f[3:-2], '\\(["\\])', '\1', 'g')
                ELSE f[2:] END, '')
    FOR f IN regexp_extract_all(',' || line_text, ',(?:{_QUOTED}|[^,]*)')] AS field
FROM invoice_csv_lines
WHERE line_no <> 1 AND trim(line_text) <> ''
"""

_TYPED_LINES = rf"""
SELECT *,
    CASE WHEN regexp_full_match(field[1], '[+-]?\d+') THEN try_cast(field[1] AS BIGINT) END AS invoiceno,
    field[2] AS stockcode,
    field[3] AS description,
    CASE WHEN regexp_full_match(field[4], '[+-]?\d+') THEN try_cast(field[4] AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(field[5], '{ISO_PATTERN}') AND field[5] NOT LIKE '0000%'
         THEN try_cast(field[5] AS TIMESTAMP) END AS invoicedate,
    field[6] AS unitprice,
    try_cast(field[7] AS DOUBLE) AS customerid,
    field[8] AS country
FROM ({_SPLIT_LINES})
"""

_CLEANED = """
SELECT coalesce(invoiceno, 0) AS invoiceno, coalesce(stockcode, 'NOVALUE') AS stockcode,
    coalesce(description, 'NOVALUE') AS description, coalesce(quantity, 0) AS quantity, invoicedate,
    coalesce(unitprice, 'NOVALUE') AS unitprice,
    CASE WHEN NOT isnan(customerid) THEN customerid ELSE 0 END AS customerid,
    coalesce(country, 'NOVALUE') AS country, year(invoicedate)::INTEGER AS invoiceyear,
    month(invoicedate)::INTEGER AS invoicemonth, day(invoicedate)::INTEGER AS invoiceday
FROM {lines}
"""

_IS_PRICE = f"(regexp_full_match(unitprice, ' *{NUMBER_PATTERN} *') AND isfinite(try_cast(unitprice AS DOUBLE)))"
# The sums below are only valid for prices that fit this decimal type; larger prices have handwritten tests.
PRICE = f"(CASE WHEN {_IS_PRICE} THEN try_cast(trim(unitprice) AS DECIMAL(27, 6)) END)"

_DAILY = f"""
SELECT invoicedate::DATE AS invoice_date, sum(quantity)::BIGINT AS items_sold,
    sum({PRICE} * quantity)::DOUBLE AS gross_profit
FROM ({{clean}}) GROUP BY ALL
"""

CLEAN_LINES = _CLEANED.format(lines="invoice_lines")
CLEAN_DELIVERED_LINES = _CLEANED.format(lines=f"({_TYPED_LINES})")
DAILY_SALES = _DAILY.format(clean=CLEAN_LINES)
DELIVERED_DAILY_SALES = _DAILY.format(clean=CLEAN_DELIVERED_LINES)

SCANNED_LINES = f"""
SELECT file_name, invoiceno, stockcode, description, quantity,
    try_strptime(field[5], ['%Y-%m-%d %H:%M:%S', '%-m/%-d/%Y %-H:%M']) AS invoicedate,
    unitprice, customerid, country
FROM ({_TYPED_LINES})
"""

INVALID_LINES = f"""
SELECT file_name, line_no, line_text,
    CASE WHEN len(field) <> 8 THEN 'field_count' ELSE concat_ws(',',
        CASE WHEN field[1] IS NOT NULL AND invoiceno IS NULL THEN 'invoiceno' END,
        CASE WHEN field[4] IS NOT NULL AND quantity IS NULL THEN 'quantity' END,
        CASE WHEN field[5] IS NOT NULL AND invoicedate IS NULL THEN 'invoicedate' END,
        CASE WHEN field[6] IS NOT NULL AND {_IS_PRICE} IS NOT TRUE THEN 'unitprice' END,
        CASE WHEN field[7] IS NOT NULL AND customerid IS NULL THEN 'customerid' END) END AS faults
FROM ({_TYPED_LINES}) WHERE faults <> ''
"""

_COLOR_SPEND = f"""
SELECT country,
    coalesce(nullif(regexp_extract(description, 'BLACK|WHITE|RED|GREEN|BLUE'), ''), 'NOCOLOR') AS product_color,
    sum(quantity)::BIGINT AS total_quantity, sum({PRICE})::DOUBLE AS total_price,
    sum({PRICE})::DOUBLE / nullif(sum(quantity), 0) AS avg_spent
FROM ({{clean}}) GROUP BY 1, 2
"""
COLOR_SPEND = _COLOR_SPEND.format(clean=CLEAN_LINES)

FEATURES = f"SELECT invoiceno, stockcode, quantity, unitprice, customerid, country FROM ({CLEAN_LINES})"

QUANTITY_RANKS = f"""
SELECT customerid, strftime(invoicedate, '%m/%d/%Y %-H:%M') AS invoicedate, quantity,
    (rank() OVER largest_first)::INTEGER AS quantityrank,
    (dense_rank() OVER largest_first)::INTEGER AS quantitydenserank,
    max(quantity) OVER largest_first AS maxpurchasequantity
FROM ({CLEAN_LINES})
WINDOW largest_first AS (PARTITION BY customerid ORDER BY quantity DESC)
"""

LATEST_MONTH_SALES = f"""
SELECT country, date_trunc('month', invoicedate)::DATE AS invoice_month,
    count(DISTINCT nullif(customerid, 0)) AS customer_count, sum(quantity)::BIGINT AS items_sold,
    sum({PRICE} * quantity)::DOUBLE AS revenue
FROM ({CLEAN_LINES})
WHERE invoicedate >= (SELECT date_trunc('month', max(invoicedate)) FROM invoice_lines)
GROUP BY 1, 2
"""

BATCH_AUDIT = f"""
WITH clean AS ({CLEAN_DELIVERED_LINES})
SELECT unnest(['clean_sales', 'select_features', 'customer_quantity_ranks']) AS job_name,
    count(*) AS row_count, coalesce(sum(quantity), 0)::BIGINT AS total_quantity
FROM clean
UNION ALL
SELECT 'country_color_spend', count(*), coalesce(sum(total_quantity), 0)::BIGINT
FROM ({_COLOR_SPEND.format(clean="FROM clean")})
UNION ALL
SELECT 'daily_sales', count(*), coalesce(sum(items_sold), 0)::BIGINT
FROM ({_DAILY.format(clean="FROM clean")})
"""
