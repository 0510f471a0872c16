"""DuckDB statements of what the purchase queries return, over the same tables.

Each constant is an independent statement of one query's result, written in
plain SQL; the tests run it on DuckDB and compare with the Spark query.
"""

# Records split on ';' with trailing empty fields dropped.
_FIELDS = r"""
split AS (
  SELECT source_file, line_no, record,
         CASE WHEN record = '' THEN ['']
              WHEN rtrim(record, ';') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(record, ';'), ';') END AS f
  FROM purchase_log
),
sales AS (
  SELECT f[2] AS product, f[5] AS client, f[7] AS country FROM split WHERE len(f) >= 7
)"""

READ_SALES_SQL = (
    "WITH" + _FIELDS + "\nSELECT source_file, line_no, f[1] AS sold_at, f[2] AS product, f[3] AS price, "
    "f[4] AS payment_type, f[5] AS client, f[6] AS city, f[7] AS country FROM split"
)

MALFORMED_PURCHASES_SQL = (
    "WITH" + _FIELDS + "\nSELECT source_file, line_no, record, CAST(len(f) AS INTEGER) AS fields FROM split WHERE len(f) < 7"
)

CLIENT_ACTIVITY_SQL = (
    "WITH" + _FIELDS + "\nSELECT client, count(*) AS n, list_sort(list(DISTINCT country)) AS countries "
    "FROM sales GROUP BY client"
)

CLIENT_COUNTRY_COUNTS_SQL = "WITH" + _FIELDS + "\nSELECT client, country, count(*) AS n FROM sales GROUP BY client, country"

PRODUCT_COUNTS_BY_COUNTRY_SQL = (
    "WITH" + _FIELDS + "\nSELECT country, product, count(*) AS n FROM sales GROUP BY country, product"
)

TOP_PRODUCT_BY_COUNTRY_SQL = (
    "WITH" + _FIELDS + ",\nc AS (SELECT country, product, count(*) AS n FROM sales GROUP BY country, product)\n"
    "SELECT country, product, n FROM c QUALIFY row_number() OVER (PARTITION BY country ORDER BY n DESC, product) = 1"
)

TOP_CLIENT_SQL = (
    "WITH" + _FIELDS + "\nSELECT client, count(*) AS n, list_sort(list(DISTINCT country)) AS countries "
    "FROM sales GROUP BY client ORDER BY n DESC, client LIMIT 1"
)

TOP_CLIENTS_K_SQL = (
    "WITH" + _FIELDS + ",\nc AS (SELECT client, count(*) AS n FROM sales GROUP BY client)\n"
    "SELECT client, n, CAST(row_number() OVER (ORDER BY n DESC, client) AS INTEGER) AS rank FROM c "
    "ORDER BY n DESC, client LIMIT 10"
)

# Clean typed purchases: seven fields, M/D/YY H:MM date, two-decimal price.
_CLEAN = r"""
split AS (
  SELECT CASE WHEN record = '' THEN ['']
              WHEN rtrim(record, ';') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(record, ';'), ';') END AS f
  FROM purchase_log
),
typed AS (
  SELECT f, TRY(strptime(f[1], '%m/%d/%y %H:%M')) AS sold_at,
         CASE WHEN regexp_full_match(f[3], '-?[0-9]+\.[0-9]{2}') THEN TRY_CAST(f[3] AS DECIMAL(12,2)) END AS price
  FROM split WHERE len(f) = 7 AND regexp_full_match(f[1], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2} [0-9]{1,2}:[0-9]{2}')
),
clean AS (SELECT f[2] AS product, f[5] AS client, f[7] AS country, sold_at, price FROM typed WHERE sold_at IS NOT NULL AND price IS NOT NULL)"""

TOP_PRODUCT_BY_REVENUE_SQL = (
    "WITH" + _CLEAN + ",\nr AS (SELECT country, product, sum(price) AS revenue FROM clean GROUP BY country, product)\n"
    "SELECT country, product, revenue FROM r QUALIFY row_number() OVER (PARTITION BY country ORDER BY revenue DESC, product) = 1"
)

MONTHLY_PURCHASES_BY_COUNTRY_SQL = (
    "WITH" + _CLEAN + "\nSELECT country, strftime(sold_at, '%Y-%m') AS month, count(*) AS purchases, sum(price) AS revenue "
    "FROM clean GROUP BY country, month"
)

PURCHASE_LOG_INGEST_SQL = r"""
WITH s AS (
  SELECT source_file, line_no,
         CASE WHEN record = '' THEN ['']
              WHEN rtrim(record, ';') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(record, ';'), ';') END AS f
  FROM purchase_log
), t AS (
  SELECT source_file, line_no, f,
         CASE WHEN regexp_full_match(f[1], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2} [0-9]{1,2}:[0-9]{2}')
              THEN TRY(strptime(f[1], '%m/%d/%y %H:%M')) END AS sold_at,
         CASE WHEN regexp_full_match(f[3], '-?[0-9]+\.[0-9]{2}') THEN TRY_CAST(f[3] AS DECIMAL(12,2)) END AS price
  FROM s WHERE len(f) = 7
)
SELECT source_file, line_no, sold_at, f[2] AS product, price, f[4] AS payment_type, f[5] AS client,
       f[6] AS city, f[7] AS country
FROM t WHERE sold_at IS NOT NULL AND price IS NOT NULL
"""

REPEAT_CLIENTS_BY_COUNTRY_SQL = (
    "WITH" + _CLEAN + "\nSELECT country, client, count(DISTINCT strftime(sold_at, '%Y-%m')) AS months "
    "FROM clean GROUP BY country, client HAVING months > 1"
)

CLIENT_RETENTION_BY_MONTH_SQL = (
    "WITH" + _CLEAN + """,
m AS (SELECT DISTINCT client, CAST(date_trunc('month', sold_at) AS DATE) AS month FROM clean),
f AS (SELECT client, min(month) AS first_month FROM m GROUP BY client)
SELECT first_month, CAST(date_diff('month', first_month, month) AS INT) AS months_later, count(*) AS clients
FROM m JOIN f USING (client) GROUP BY 1, 2"""
)

CLIENT_VALUE_SEGMENTS_SQL = "WITH" + _CLEAN + """,
clients AS (SELECT client, max(sold_at) AS last_sold_at, count(*) AS purchases, sum(price) AS revenue FROM clean GROUP BY client),
below AS (
  SELECT *, count(*) OVER () AS clients, rank() OVER (ORDER BY last_sold_at) - 1 AS older,
         rank() OVER (ORDER BY purchases) - 1 AS fewer, rank() OVER (ORDER BY revenue) - 1 AS less FROM clients
)
SELECT client, last_sold_at, purchases, CAST(revenue AS DECIMAL(22,2)) AS revenue, CAST(1 + 5 * older // clients AS INTEGER) AS recency,
       CAST(1 + 5 * fewer // clients AS INTEGER) AS frequency, CAST(1 + 5 * less // clients AS INTEGER) AS money
FROM below"""
