"""DuckDB reference queries used to test the deterministic jobs in `exploration`."""

from tillworks.functions.invoice_fields import INVOICE_COLUMNS
from tillworks.queries.sales_etl_sql import CLEAN_LINES

DATASET_SIZES = " UNION ALL ".join(f"""
    SELECT '{name}' AS dataset, count(*) AS row_count,
        (SELECT string_agg(column_name, ',' ORDER BY column_index) FROM duckdb_columns()
         WHERE table_name = '{name}') AS column_names
    FROM {name}
    """ for name in ("consumer_identities", "partner_identities"))

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {ordinal} AS ordinal, '{data_type}' AS data_type,
        count({name}) FILTER ({f"NOT isnan({name})" if data_type == "double" else "true"}) AS non_null,
        count(*) AS row_count
    FROM invoice_lines
    """ for ordinal, (name, data_type) in enumerate(INVOICE_COLUMNS.items()))

PEOPLE = "SELECT name, age FROM staff_members"

LARGEST_LINES = """
SELECT * FROM invoice_lines
ORDER BY quantity DESC NULLS LAST, invoiceno, stockcode, description, invoicedate, unitprice, customerid, country
LIMIT 5
"""

SORTED_LINES = f"""
SELECT row_number() OVER (ORDER BY invoicedate::DATE DESC NULLS LAST, invoiceno, stockcode) - 1 AS row_position,
    invoiceno, stockcode, invoiceyear, invoicemonth, invoiceday
FROM ({CLEAN_LINES})
"""

SPOT_CHECK = f"SELECT * FROM ({SORTED_LINES}) WHERE row_position IN (1, 5, 20)"

USER_AUDIENCES = """
SELECT id, category, audience
FROM user_accounts
JOIN (VALUES ('household', 'private'), ('trade', 'business'), ('trade/export', 'business'), (NULL, 'unknown'))
    AS lookup (category, audience) USING (category)
"""

INTEGER_SEQUENCE = "SELECT id, id * 10 AS idby10 FROM (SELECT row_number() OVER () - 1 AS id FROM invoice_lines)"
