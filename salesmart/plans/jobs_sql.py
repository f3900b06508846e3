"""What the named jobs return, stated as plain SQL over the source tables.

Each constant is one query, written for DuckDB against views named after the
source tables (``order_headers``, ``orderdetails``, ...).  The tests run them
next to the Spark jobs and compare results row by row; they document the
meaning of every number independently of how Spark computes it.

``WAREHOUSE`` defines the warehouse tables as common table expressions; each
report statement is that prefix followed by its own SELECT.
"""

from __future__ import annotations

WAREHOUSE = """
WITH lines AS (
    SELECT d.orderNumber AS order_number,
           h.customerNumber AS customer_key,
           h.orderDate AS date_key,
           d.productCode AS product_key,
           d.quantityOrdered AS quantity_ordered,
           d.priceEach AS price_each
    FROM orderdetails d
    JOIN order_headers h ON h.orderNumber = d.orderNumber
),
dim_customer AS (
    SELECT c.customerNumber AS customer_key,
           c.customerName AS customer_name,
           c.city,
           c.country,
           e.officeCode AS office_key
    FROM customers c
    LEFT JOIN employees e ON e.employeeNumber = c.salesRepEmployeeNumber
),
dim_product AS (
    SELECT productCode AS product_key,
           productName AS product_name,
           productLine AS product_line,
           CAST(quantityInStock AS INTEGER) AS quantity_in_stock,
           buyPrice AS buy_price,
           MSRP AS msrp
    FROM products
),
dim_office AS (
    SELECT officeCode AS office_key, city, country FROM offices
),
fact_city_sales AS (
    SELECT l.date_key, l.customer_key, c.city, c.country,
           CAST(SUM(l.quantity_ordered * l.price_each) AS DECIMAL(18,2)) AS total_revenue,
           CAST(COUNT(DISTINCT l.order_number) AS BIGINT) AS order_count
    FROM lines l
    JOIN dim_customer c ON c.customer_key = l.customer_key
    GROUP BY l.date_key, l.customer_key, c.city, c.country
),
fact_product_sales AS (
    SELECT l.date_key, p.product_key, p.product_name, p.product_line,
           CAST(SUM(l.quantity_ordered * l.price_each) AS DECIMAL(18,2)) AS total_revenue,
           CAST(SUM(l.quantity_ordered) AS BIGINT) AS units_sold
    FROM lines l
    JOIN dim_product p ON p.product_key = l.product_key
    GROUP BY l.date_key, p.product_key, p.product_name, p.product_line
),
fact_productline_sales AS (
    SELECT l.date_key, p.product_line,
           CAST(SUM(l.quantity_ordered * l.price_each) AS DECIMAL(18,2)) AS total_revenue,
           CAST(SUM(l.quantity_ordered) AS BIGINT) AS units_sold
    FROM lines l
    JOIN dim_product p ON p.product_key = l.product_key
    GROUP BY l.date_key, p.product_line
),
fact_office_sales AS (
    SELECT l.date_key, o.office_key, o.city, o.country,
           CAST(SUM(l.quantity_ordered * l.price_each) AS DECIMAL(18,2)) AS total_revenue,
           CAST(COUNT(DISTINCT l.order_number) AS BIGINT) AS order_count,
           CAST(COUNT(DISTINCT l.customer_key) AS BIGINT) AS customer_count
    FROM lines l
    JOIN dim_customer c ON c.customer_key = l.customer_key
    JOIN dim_office o ON o.office_key = c.office_key
    GROUP BY l.date_key, o.office_key, o.city, o.country
),
stock AS (
    SELECT p.*,
           CAST(COALESCE(s.ordered, 0) AS BIGINT) AS total_ordered,
           CAST(p.quantity_in_stock AS BIGINT) - CAST(COALESCE(s.ordered, 0) AS BIGINT) AS remaining
    FROM dim_product p
    LEFT JOIN (SELECT product_key, SUM(quantity_ordered) AS ordered FROM lines GROUP BY product_key) s
           ON s.product_key = p.product_key
),
fact_stock_health AS (
    SELECT product_key, product_name, product_line, quantity_in_stock, buy_price, msrp,
           total_ordered,
           remaining AS remaining_stock,
           CAST(remaining * buy_price AS DECIMAL(18,2)) AS remaining_value,
           CASE WHEN remaining IS NULL THEN NULL
                WHEN remaining <= 0 THEN 'Out of Stock'
                WHEN 5 * remaining < quantity_in_stock THEN 'Low Stock'
                WHEN 2 * remaining < quantity_in_stock THEN 'Watch out'
                ELSE 'Healthy' END AS status
    FROM stock
)
"""

_YEAR = "CAST(year(date_key) AS VARCHAR)"
_QUARTER = f"{_YEAR} || ' Q' || CAST(quarter(date_key) AS VARCHAR)"
_HALF = f"{_YEAR} || ' H' || CASE WHEN month(date_key) <= 6 THEN '1' ELSE '2' END"
_IN_2025 = "date_key BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'"
_OFFICE_COUNTRY = "country = (SELECT country FROM offices WHERE officeCode = 'BR0100')"


def _city(period: str, where: str = "TRUE") -> str:
    return WAREHOUSE + f"""
SELECT city, country, {period} AS period,
       CAST(SUM(total_revenue) AS DECIMAL(18,2)) AS revenue,
       CAST(SUM(order_count) AS BIGINT) AS orders
FROM fact_city_sales
WHERE {where}
GROUP BY city, country, period
ORDER BY revenue DESC NULLS LAST, city ASC NULLS FIRST, country ASC NULLS FIRST, period ASC NULLS FIRST
LIMIT 15
"""


def _office(period: str, where: str = "TRUE") -> str:
    return WAREHOUSE + f"""
SELECT office_key, city, country, {period} AS period,
       CAST(SUM(total_revenue) AS DECIMAL(18,2)) AS revenue,
       CAST(SUM(order_count) AS BIGINT) AS orders,
       CAST(SUM(customer_count) AS BIGINT) AS customers
FROM fact_office_sales
WHERE {where}
GROUP BY office_key, city, country, period
ORDER BY revenue DESC NULLS LAST, office_key ASC NULLS FIRST, city ASC NULLS FIRST,
         country ASC NULLS FIRST, period ASC NULLS FIRST
"""


def _productline(period: str, where: str = "TRUE") -> str:
    return WAREHOUSE + f"""
SELECT product_line, {period} AS period,
       CAST(SUM(total_revenue) AS DECIMAL(18,2)) AS revenue,
       CAST(SUM(units_sold) AS BIGINT) AS units
FROM fact_productline_sales
WHERE {where}
GROUP BY product_line, period
ORDER BY revenue DESC NULLS LAST, product_line ASC NULLS FIRST, period ASC NULLS FIRST
"""


def _product(period: str, where: str = "TRUE") -> str:
    return WAREHOUSE + f"""
SELECT product_name, product_line, {period} AS period,
       CAST(SUM(total_revenue) AS DECIMAL(18,2)) AS revenue,
       CAST(SUM(units_sold) AS BIGINT) AS units
FROM fact_product_sales
WHERE {where}
GROUP BY product_name, product_line, period
ORDER BY revenue DESC NULLS LAST, product_name ASC NULLS FIRST, product_line ASC NULLS FIRST,
         period ASC NULLS FIRST
LIMIT 8
"""


DIM_DATE = """
SELECT date_key,
       CAST(year(date_key) AS SMALLINT) AS year,
       CAST(quarter(date_key) AS TINYINT) AS quarter,
       CAST(CASE WHEN month(date_key) <= 6 THEN 1 ELSE 2 END AS TINYINT) AS half_year,
       CAST(month(date_key) AS TINYINT) AS month,
       monthname(date_key) AS month_name,
       'Q' || CAST(quarter(date_key) AS VARCHAR) || ' ' || CAST(year(date_key) AS VARCHAR) AS quarter_label,
       'H' || CASE WHEN month(date_key) <= 6 THEN '1' ELSE '2' END || ' ' || CAST(year(date_key) AS VARCHAR)
           AS half_label
FROM (SELECT orderDate AS date_key FROM order_headers
      UNION
      SELECT paymentDate FROM payments) d
WHERE date_key IS NOT NULL
"""

DIM_PRODUCT = WAREHOUSE + "SELECT * FROM dim_product"
DIM_CUSTOMER = WAREHOUSE + "SELECT * FROM dim_customer"
DIM_OFFICE = WAREHOUSE + "SELECT * FROM dim_office"
DIM_ORDER_DETAILS = WAREHOUSE + "SELECT * FROM lines"

CUSTOMERS_WITHOUT_OFFICE = """
SELECT c.customerNumber AS customer_key,
       CASE WHEN c.salesRepEmployeeNumber IS NULL THEN 'no_rep'
            WHEN e.employeeNumber IS NULL THEN 'rep_not_found'
            ELSE 'rep_without_office' END AS reason
FROM customers c
LEFT JOIN employees e ON e.employeeNumber = c.salesRepEmployeeNumber
WHERE e.officeCode IS NULL
"""

FACT_STOCK_HEALTH = WAREHOUSE + "SELECT * FROM fact_stock_health"
FACT_CITY_SALES = WAREHOUSE + "SELECT * FROM fact_city_sales"
FACT_PRODUCTLINE_SALES = WAREHOUSE + "SELECT * FROM fact_productline_sales"
FACT_PRODUCT_SALES = WAREHOUSE + "SELECT * FROM fact_product_sales"
FACT_OFFICE_SALES = WAREHOUSE + "SELECT * FROM fact_office_sales"

STOCK_STATUS_SUMMARY = WAREHOUSE + """
SELECT product_line, status,
       CAST(COUNT(*) AS BIGINT) AS products,
       CAST(SUM(remaining_stock) AS BIGINT) AS remaining_stock,
       CAST(SUM(remaining_value) AS DECIMAL(18,2)) AS remaining_value
FROM fact_stock_health
GROUP BY product_line, status
"""

REVENUE_RECONCILIATION = WAREHOUSE + """
SELECT 'dim_order_details' AS table_name,
       CAST(COALESCE(SUM(quantity_ordered * price_each), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(COALESCE(SUM(quantity_ordered), 0) AS BIGINT) AS units,
       CAST(COUNT(DISTINCT order_number) AS BIGINT) AS orders
FROM lines
UNION ALL
SELECT 'fact_city_sales', CAST(COALESCE(SUM(total_revenue), 0) AS DECIMAL(18,2)), NULL,
       CAST(COALESCE(SUM(order_count), 0) AS BIGINT)
FROM fact_city_sales
UNION ALL
SELECT 'fact_productline_sales', CAST(COALESCE(SUM(total_revenue), 0) AS DECIMAL(18,2)),
       CAST(COALESCE(SUM(units_sold), 0) AS BIGINT), NULL
FROM fact_productline_sales
UNION ALL
SELECT 'fact_product_sales', CAST(COALESCE(SUM(total_revenue), 0) AS DECIMAL(18,2)),
       CAST(COALESCE(SUM(units_sold), 0) AS BIGINT), NULL
FROM fact_product_sales
UNION ALL
SELECT 'fact_office_sales', CAST(COALESCE(SUM(total_revenue), 0) AS DECIMAL(18,2)), NULL,
       CAST(COALESCE(SUM(order_count), 0) AS BIGINT)
FROM fact_office_sales
UNION ALL
SELECT 'fact_stock_health', NULL, CAST(COALESCE(SUM(total_ordered), 0) AS BIGINT), NULL
FROM fact_stock_health
"""

STOCK_HEALTH = WAREHOUSE + """
SELECT * FROM fact_stock_health
ORDER BY remaining_stock DESC NULLS LAST, product_key ASC NULLS FIRST
"""

CITY_SALES_ANNUAL = _city(_YEAR)
CITY_SALES_QUARTERLY = _city(_QUARTER)
CITY_SALES_SEMI = _city(_HALF)
CITY_SALES_COUNTRY = _city(_YEAR, _OFFICE_COUNTRY)
CITY_SALES_COUNTRY_RANGE = _city(_QUARTER, f"{_IN_2025} AND {_OFFICE_COUNTRY}")
CITY_SALES_DATE_RANGE = _city(_QUARTER, _IN_2025)
CITY_SALES_LONE_BOUND = _city(_YEAR)
CITY_SALES_REVERSED_RANGE = _city(_YEAR, "date_key BETWEEN DATE '2026-01-01' AND DATE '2025-01-01'")
CITY_SALES_NAMED_QUARTER = _city(_QUARTER, "month(date_key) BETWEEN 10 AND 12")

OFFICE_SALES_ANNUAL = _office(_YEAR)
OFFICE_SALES_QUARTERLY = _office(_QUARTER)
OFFICE_SALES_SEMI = _office(_HALF)
OFFICE_SALES_COUNTRY = _office(_YEAR, _OFFICE_COUNTRY)
OFFICE_SALES_DATE_RANGE = _office(_QUARTER, _IN_2025)
OFFICE_SALES_NAMED_QUARTER_YEAR = _office(
    _QUARTER, "date_key BETWEEN DATE '2025-04-01' AND DATE '2025-06-30'"
)

PRODUCTLINE_SALES_ANNUAL = _productline(_YEAR)
PRODUCTLINE_SALES_SEMI = _productline(_HALF)
PRODUCTLINE_SALES_QUARTERLY = _productline(_QUARTER)
PRODUCTLINE_SALES_DATE_RANGE = _productline(_QUARTER, _IN_2025)

PRODUCT_SALES_ANNUAL = _product(_YEAR)
PRODUCT_SALES_QUARTERLY = _product(_QUARTER)
PRODUCT_SALES_SEMI = _product(_HALF)
PRODUCT_SALES_DATE_RANGE = _product(_QUARTER, _IN_2025)
PRODUCT_SALES_NAMED_HALF = _product(_HALF, "month(date_key) >= 7")

CUSTOMER_COUNTRIES = WAREHOUSE + """
SELECT DISTINCT country FROM dim_customer WHERE country IS NOT NULL ORDER BY country
"""

ORDER_DATE_BOUNDS = WAREHOUSE + """
SELECT COALESCE(strftime(MIN(date_key), '%Y-%m-%d'), '') AS date_min,
       COALESCE(strftime(MAX(date_key), '%Y-%m-%d'), '') AS date_max
FROM lines
"""

_LINK = """
    CASE WHEN regexp_full_match(checkNumber, 'CHK-[0-9]+')
          AND 'CHK-' || CAST(TRY_CAST(substr(checkNumber, 5) AS BIGINT) AS VARCHAR) = checkNumber
         THEN TRY_CAST(substr(checkNumber, 5) AS BIGINT) END"""

CHECK_PRIMARY_KEY_ORDERDETAILS = """
SELECT orderNumber, productCode, CAST(COUNT(*) AS BIGINT) AS n
FROM orderdetails
GROUP BY orderNumber, productCode
HAVING COUNT(*) > 1 OR orderNumber IS NULL OR productCode IS NULL
"""

CHECK_PRIMARY_KEY_PAYMENTS = """
SELECT customerNumber, checkNumber, CAST(COUNT(*) AS BIGINT) AS n
FROM payments
GROUP BY customerNumber, checkNumber
HAVING COUNT(*) > 1 OR customerNumber IS NULL OR checkNumber IS NULL
"""


def _key_health(table: str, key: str) -> str:
    cols = [c.strip() for c in key.split(",")]
    nonnull = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    anynull = " OR ".join(f"{c} IS NULL" for c in cols)
    return f"""
SELECT '{table}' AS table_name,
       CAST((SELECT COUNT(*) FROM (SELECT {key} FROM {table} WHERE {nonnull}
                                   GROUP BY {key} HAVING COUNT(*) > 1)) AS BIGINT) AS duplicate_keys,
       CAST((SELECT COUNT(*) FROM {table} WHERE {nonnull})
            - (SELECT COUNT(*) FROM (SELECT DISTINCT {key} FROM {table} WHERE {nonnull})) AS BIGINT)
           AS surplus_rows,
       CAST((SELECT COUNT(*) FROM {table} WHERE {anynull}) AS BIGINT) AS null_keys
"""


_KEYS = [
    ("productlines", "productLine"),
    ("offices", "officeCode"),
    ("employees", "employeeNumber"),
    ("customers", "customerNumber"),
    ("products", "productCode"),
    ("order_headers", "orderNumber"),
    ("orderdetails", "orderNumber, productCode"),
    ("payments", "customerNumber, checkNumber"),
]
_REFERENCES = [
    ("employees", "officeCode", "offices", "officeCode"),
    ("customers", "salesRepEmployeeNumber", "employees", "employeeNumber"),
    ("products", "productLine", "productlines", "productLine"),
    ("order_headers", "customerNumber", "customers", "customerNumber"),
    ("orderdetails", "orderNumber", "order_headers", "orderNumber"),
    ("orderdetails", "productCode", "products", "productCode"),
    ("payments", "customerNumber", "customers", "customerNumber"),
]

CHECK_PRIMARY_KEYS_SOURCE = "\nUNION ALL\n".join(_key_health(t, k) for t, k in _KEYS)


def _orphan_rows(child: str, column: str, parent: str, parent_column: str) -> str:
    return f"""(SELECT {column} FROM {child} WHERE {column} IS NOT NULL
   AND {column} NOT IN (SELECT {parent_column} FROM {parent} WHERE {parent_column} IS NOT NULL))"""


CHECK_FOREIGN_KEYS = "\nUNION ALL\n".join(
    f"""
SELECT '{c}' AS child_table, '{col}' AS child_column, '{p}' AS parent_table,
       CAST(COUNT(*) AS BIGINT) AS orphan_rows, CAST(COUNT(DISTINCT {col}) AS BIGINT) AS orphan_values
FROM {_orphan_rows(c, col, p, pc)} o"""
    for c, col, p, pc in _REFERENCES
)

ORPHAN_ORDER_LINES = """
SELECT d.orderNumber, d.productCode, d.quantityOrdered, d.priceEach, d.orderLineNumber,
       CASE WHEN no_order AND no_product THEN 'both' WHEN no_order THEN 'order' ELSE 'product' END AS missing
FROM (
    SELECT *,
           orderNumber IS NOT NULL AND orderNumber NOT IN (SELECT orderNumber FROM order_headers) AS no_order,
           productCode IS NOT NULL AND productCode NOT IN (SELECT productCode FROM products) AS no_product
    FROM orderdetails
) d
WHERE no_order OR no_product
"""

_TOO_LONG = [
    ("productlines", "productLine", 50),
    ("offices", "officeCode", 10),
    ("offices", "city", 50),
    ("offices", "country", 50),
    ("employees", "officeCode", 10),
    ("employees", "email", 100),
    ("customers", "customerName", 50),
    ("customers", "city", 50),
    ("customers", "country", 50),
    ("products", "productCode", 15),
    ("products", "productName", 70),
    ("products", "productLine", 50),
    ("order_headers", "status", 15),
    ("orderdetails", "productCode", 15),
    ("payments", "checkNumber", 50),
]
_NEGATIVE = [
    ("customers", "creditLimit"),
    ("products", "quantityInStock"),
    ("products", "buyPrice"),
    ("products", "MSRP"),
    ("orderdetails", "quantityOrdered"),
    ("orderdetails", "priceEach"),
    ("payments", "amount"),
]

CHECK_COLUMNS_SOURCE = "SELECT * FROM (" + "\nUNION ALL\n".join(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'too_long' AS rule, "
        f"CAST(COUNT(*) AS BIGINT) AS n FROM {t} WHERE length({c}) > {n}"
        for t, c, n in _TOO_LONG
    ]
    + [
        f"SELECT '{t}', '{c}', 'negative', CAST(COUNT(*) AS BIGINT) FROM {t} WHERE {c} < 0"
        for t, c in _NEGATIVE
    ]
) + ") WHERE n > 0"

CHECK_PRICE_BAND = """
SELECT d.orderNumber, d.productCode, d.priceEach, p.buyPrice, p.MSRP
FROM orderdetails d
JOIN products p ON p.productCode = d.productCode
WHERE d.priceEach IS NOT NULL AND p.buyPrice IS NOT NULL AND p.MSRP IS NOT NULL
  AND (d.priceEach < p.buyPrice OR d.priceEach > p.MSRP)
"""

CHECK_SINGLE_PRICE = """
SELECT productCode, CAST(COUNT(DISTINCT priceEach) AS BIGINT) AS n_prices
FROM orderdetails
GROUP BY productCode
HAVING COUNT(DISTINCT priceEach) > 1
"""

CHECK_PAYMENT_AMOUNT = f"""
WITH expected AS (
    SELECT orderNumber, CAST(SUM(quantityOrdered * priceEach) AS DECIMAL(18,2)) AS expected
    FROM orderdetails GROUP BY orderNumber
),
paid AS (
    SELECT n AS orderNumber, CAST(SUM(amount) AS DECIMAL(18,2)) AS paid
    FROM (SELECT {_LINK} AS n, amount FROM payments) p
    WHERE n IS NOT NULL
    GROUP BY n
)
SELECT COALESCE(e.orderNumber, p.orderNumber) AS orderNumber, e.expected, p.paid
FROM expected e
FULL OUTER JOIN paid p ON p.orderNumber = e.orderNumber
WHERE e.expected IS DISTINCT FROM p.paid
"""

CHECK_PAYMENT_DATE = f"""
SELECT h.orderNumber, h.orderDate, p.paymentDate
FROM (SELECT {_LINK} AS n, paymentDate FROM payments) p
JOIN order_headers h ON h.orderNumber = p.n
WHERE p.paymentDate IS DISTINCT FROM h.orderDate
"""

SOURCE_QUALITY_AUDIT = "SELECT * FROM (" + "\nUNION ALL\n".join(
    [
        f"""SELECT '{t}' AS table_name, 'duplicate_key' AS rule, '{k.replace(" ", "")}' AS column_name,
       CAST(COUNT(*) AS BIGINT) AS n
FROM (SELECT {k} FROM {t} WHERE {" AND ".join(c.strip() + " IS NOT NULL" for c in k.split(","))}
      GROUP BY {k} HAVING COUNT(*) > 1)"""
        for t, k in _KEYS
    ]
    + [
        f"""SELECT '{t}', 'null_key', '{k.replace(" ", "")}', CAST(COUNT(*) AS BIGINT)
FROM {t} WHERE {" OR ".join(c.strip() + " IS NULL" for c in k.split(","))}"""
        for t, k in _KEYS
    ]
    + [
        f"SELECT '{c}', 'orphan', '{col}', CAST(COUNT(*) AS BIGINT) FROM {_orphan_rows(c, col, p, pc)} o"
        for c, col, p, pc in _REFERENCES
    ]
) + ") WHERE n > 0"

DATA_RULES_AUDIT = f"""
SELECT 'price_band' AS rule, CAST(COUNT(*) AS BIGINT) AS violations FROM ({CHECK_PRICE_BAND})
UNION ALL SELECT 'single_price', CAST(COUNT(*) AS BIGINT) FROM ({CHECK_SINGLE_PRICE})
UNION ALL SELECT 'payment_amount', CAST(COUNT(*) AS BIGINT) FROM ({CHECK_PAYMENT_AMOUNT})
UNION ALL SELECT 'payment_date', CAST(COUNT(*) AS BIGINT) FROM ({CHECK_PAYMENT_DATE})
"""

_WALK = """
WITH RECURSIVE walk(start, cur, depth, path) AS (
    SELECT employeeNumber, employeeNumber, 0, [employeeNumber] FROM employees
    UNION ALL
    SELECT w.start, m.employeeNumber, w.depth + 1, list_append(w.path, m.employeeNumber)
    FROM walk w
    JOIN employees e ON e.employeeNumber = w.cur
    JOIN employees m ON m.employeeNumber = e.reportsTo
    WHERE NOT list_contains(w.path, m.employeeNumber)
)"""

EMPLOYEE_REPORTING_CHAIN = _WALK + """,
last AS (SELECT start, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY start)
SELECT l.start AS employeeNumber,
       CASE WHEN e.reportsTo IS NULL THEN 'ok'
            WHEN m.employeeNumber IS NULL THEN 'broken'
            ELSE 'cycle' END AS chain_status,
       CASE WHEN e.reportsTo IS NULL THEN l.cur END AS top_manager,
       CAST(CASE WHEN e.reportsTo IS NULL THEN l.depth END AS INTEGER) AS depth
FROM last l
JOIN employees e ON e.employeeNumber = l.cur
LEFT JOIN employees m ON m.employeeNumber = e.reportsTo
"""

MANAGER_TEAM_REVENUE = _WALK + """,
own AS (
    SELECT c.salesRepEmployeeNumber AS rep, SUM(d.quantityOrdered * d.priceEach) AS amount
    FROM orderdetails d
    JOIN order_headers h ON h.orderNumber = d.orderNumber
    JOIN customers c ON c.customerNumber = h.customerNumber
    GROUP BY c.salesRepEmployeeNumber
)
SELECT w.cur AS employeeNumber,
       CAST(COUNT(*) AS BIGINT) AS team_size,
       CAST(COALESCE(SUM(o.amount), 0) AS DECIMAL(18,2)) AS team_revenue
FROM (SELECT DISTINCT start, cur FROM walk) w
LEFT JOIN own o ON o.rep = w.start
GROUP BY w.cur
"""

_TABLE_STATEMENTS = [
    ("dim_date", DIM_DATE),
    ("dim_product", DIM_PRODUCT),
    ("dim_customer", DIM_CUSTOMER),
    ("dim_office", DIM_OFFICE),
    ("dim_order_details", DIM_ORDER_DETAILS),
    ("fact_stock_health", FACT_STOCK_HEALTH),
    ("fact_city_sales", FACT_CITY_SALES),
    ("fact_productline_sales", FACT_PRODUCTLINE_SALES),
    ("fact_product_sales", FACT_PRODUCT_SALES),
    ("fact_office_sales", FACT_OFFICE_SALES),
]

WAREHOUSE_REFRESH = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_written FROM ({sql})"
    for name, sql in _TABLE_STATEMENTS
)

ASSIGN_FACT_IDS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, "
    f"CAST(COUNT(*) AS BIGINT) AS distinct_ids, CAST(0 AS BIGINT) AS null_ids FROM ({sql})"
    for name, sql in _TABLE_STATEMENTS
    if name in ("fact_city_sales", "fact_productline_sales", "fact_product_sales", "fact_office_sales")
)

_DIM_COLUMNS = {
    "dim_date": ["date_key", "year", "quarter", "half_year", "month", "month_name", "quarter_label", "half_label"],
    "dim_product": ["product_key", "product_name", "product_line", "quantity_in_stock", "buy_price", "msrp"],
    "dim_customer": ["customer_key", "customer_name", "city", "country", "office_key"],
    "dim_office": ["office_key", "city", "country"],
    "dim_order_details": ["order_number", "customer_key", "date_key", "product_key", "quantity_ordered", "price_each"],
}
_DIM_KEYS = {
    "dim_date": "date_key",
    "dim_product": "product_key",
    "dim_customer": "customer_key",
    "dim_office": "office_key",
}
_DIM_LENGTHS = {"product_key": 15, "product_name": 70, "product_line": 50, "customer_name": 50, "city": 50,
                "country": 50, "office_key": 10}
_DIM_SQL = dict(_TABLE_STATEMENTS)


def _dimension_checks() -> str:
    parts = []
    for table, cols in _DIM_COLUMNS.items():
        src = _DIM_SQL[table]
        for c in cols:
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, 'null' AS rule, "
                         f"CAST(COUNT(*) AS BIGINT) AS n FROM ({src}) WHERE {c} IS NULL")
            if c in _DIM_LENGTHS:
                parts.append(f"SELECT '{table}', '{c}', 'too_long', CAST(COUNT(*) AS BIGINT) "
                             f"FROM ({src}) WHERE length({c}) > {_DIM_LENGTHS[c]}")
        if table in _DIM_KEYS:
            k = _DIM_KEYS[table]
            parts.append(f"SELECT '{table}', '{k}', 'duplicate_key', CAST(COUNT(*) AS BIGINT) FROM "
                         f"(SELECT {k} FROM ({src}) WHERE {k} IS NOT NULL GROUP BY {k} HAVING COUNT(*) > 1)")
    return "SELECT * FROM (" + "\nUNION ALL\n".join(parts) + ") WHERE n > 0"


WAREHOUSE_REFRESH_STRICT = _dimension_checks()

LOAD_OPERATIONAL_TABLES = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read,
       CAST(COUNT(*) FILTER (WHERE {" AND ".join(c.strip() + " IS NOT NULL" for c in k.split(","))}) AS BIGINT)
           AS rows_loaded,
       CAST(COUNT(*) FILTER (WHERE {" OR ".join(c.strip() + " IS NULL" for c in k.split(","))}) AS BIGINT)
           AS rows_rejected
FROM {t}"""
    for t, k in [
        ("productlines", "productLine"),
        ("offices", "officeCode"),
        ("employees", "employeeNumber"),
        ("customers", "customerNumber"),
        ("products", "productCode"),
        ("order_headers", "orderNumber"),
        ("orderdetails", "orderNumber, productCode"),
        ("payments", "customerNumber, checkNumber"),
    ]
)

OFFICE_DISTINCT_CUSTOMERS = WAREHOUSE + """
SELECT o.office_key, o.city, o.country, CAST(year(f.date_key) AS VARCHAR) AS period,
       CAST(COUNT(DISTINCT f.customer_key) AS BIGINT) AS customers
FROM fact_city_sales f
JOIN dim_customer c ON c.customer_key = f.customer_key
JOIN dim_office o ON o.office_key = c.office_key
GROUP BY o.office_key, o.city, o.country, period
ORDER BY customers DESC NULLS LAST, office_key ASC NULLS FIRST, city ASC NULLS FIRST,
         country ASC NULLS FIRST, period ASC NULLS FIRST
"""

LATE_PAYMENTS = WAREHOUSE + f"""
SELECT c.office_key, CAST(year(h.orderDate) AS VARCHAR) AS period,
       CAST(COUNT(*) AS BIGINT) AS late_payments,
       CAST(SUM(p.amount) AS DECIMAL(18,2)) AS late_amount,
       CAST(MAX(p.paymentDate - h.orderDate) AS INTEGER) AS max_delay_days
FROM (SELECT {_LINK} AS n, paymentDate, amount FROM payments) p
JOIN order_headers h ON h.orderNumber = p.n
JOIN dim_customer c ON c.customer_key = h.customerNumber
JOIN dim_office o ON o.office_key = c.office_key
WHERE p.paymentDate > h.orderDate
GROUP BY c.office_key, period
ORDER BY office_key ASC NULLS FIRST, period ASC NULLS FIRST
"""

UNPAID_ORDERS_BY_OFFICE = WAREHOUSE + f"""
, totals AS (
    SELECT orderNumber, SUM(quantityOrdered * priceEach) AS value FROM orderdetails GROUP BY orderNumber
),
paid AS (
    SELECT DISTINCT n FROM (SELECT {_LINK} AS n FROM payments) p WHERE n IS NOT NULL
)
SELECT c.office_key, CAST(year(h.orderDate) AS VARCHAR) AS period,
       CAST(COUNT(*) AS BIGINT) AS unpaid_orders,
       CAST(SUM(t.value) AS DECIMAL(18,2)) AS unpaid_value
FROM totals t
JOIN order_headers h ON h.orderNumber = t.orderNumber
JOIN dim_customer c ON c.customer_key = h.customerNumber
JOIN dim_office o ON o.office_key = c.office_key
WHERE t.orderNumber NOT IN (SELECT n FROM paid)
GROUP BY c.office_key, period
ORDER BY office_key ASC NULLS FIRST, period ASC NULLS FIRST
"""

_ORDER_VALUES = """
    SELECT h.orderNumber, h.customerNumber, h.orderDate,
           CAST(SUM(COALESCE(d.quantityOrdered, 0) * COALESCE(d.priceEach, 0)) AS DECIMAL(18,2)) AS total
    FROM order_headers h JOIN orderdetails d ON d.orderNumber = h.orderNumber
    GROUP BY ALL
"""

# Candidates are listed pair by pair here; the job counts them.
MATCH_UNLINKED_PAYMENTS = f"""
WITH linked AS (
    SELECT DISTINCT p.*, h.orderNumber AS own
    FROM payments p LEFT JOIN order_headers h ON p.checkNumber = 'CHK-' || h.orderNumber
),
orders AS (
    SELECT * FROM ({_ORDER_VALUES}) WHERE orderNumber NOT IN (SELECT own FROM linked WHERE own IS NOT NULL)
),
open_payments AS (SELECT row_number() OVER () AS id, * EXCLUDE (own) FROM linked WHERE own IS NULL),
pairs AS (
    SELECT p.id, o.orderNumber FROM open_payments p
    JOIN orders o ON o.customerNumber = p.customerNumber AND o.total = p.amount
),
candidates AS (SELECT id, COUNT(*) AS n, MIN(orderNumber) AS orderNumber FROM pairs GROUP BY id),
wanted AS (SELECT orderNumber, COUNT(*) AS n FROM pairs GROUP BY orderNumber)
SELECT p.customerNumber, p.checkNumber, p.paymentDate, p.amount,
       CASE WHEN c.n = 1 AND w.n = 1 THEN c.orderNumber END AS orderNumber,
       CASE WHEN c.n IS NULL THEN 'unmatched' WHEN c.n = 1 AND w.n = 1 THEN 'matched' ELSE 'ambiguous' END AS match_status
FROM open_payments p
LEFT JOIN candidates c ON c.id = p.id
LEFT JOIN wanted w ON w.orderNumber = c.orderNumber
"""

CUSTOMER_ACCOUNT_STATEMENT = f"""
WITH entries AS (
    SELECT customerNumber, orderDate AS entry_date, 'order' AS entry_type,
           CAST(orderNumber AS VARCHAR) AS reference, total AS amount
    FROM ({_ORDER_VALUES}) WHERE customerNumber IS NOT NULL
    UNION ALL
    SELECT customerNumber, paymentDate, 'payment', checkNumber, CAST(-COALESCE(amount, 0) AS DECIMAL(18,2)) FROM payments
),
numbered AS (
    SELECT *, row_number() OVER w AS entry_no, CAST(SUM(amount) OVER (w ROWS UNBOUNDED PRECEDING) AS DECIMAL(18,2)) AS balance
    FROM entries
    WINDOW w AS (PARTITION BY customerNumber ORDER BY entry_date NULLS FIRST, entry_type, reference, amount)
)
SELECT n.customerNumber, entry_no, entry_date, entry_type, reference, amount, balance, balance > c.creditLimit AS over_limit
FROM numbered n LEFT JOIN customers c ON c.customerNumber = n.customerNumber
"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH held AS (
    SELECT DISTINCT d.orderNumber, d.productCode
    FROM orderdetails d JOIN order_headers h USING (orderNumber) JOIN products p USING (productCode)
),
per_product AS (SELECT productCode, COUNT(*) AS n FROM held GROUP BY productCode),
pairs AS (
    SELECT a.productCode AS product_a, b.productCode AS product_b, COUNT(*) AS orders_together
    FROM held a JOIN held b ON a.orderNumber = b.orderNumber AND a.productCode < b.productCode
    GROUP BY ALL
)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       CAST(orders_together * (SELECT COUNT(DISTINCT orderNumber) FROM held) AS DOUBLE) / CAST(a.n * b.n AS DOUBLE) AS lift
FROM pairs JOIN per_product a ON a.productCode = product_a JOIN per_product b ON b.productCode = product_b
"""

OPEN_RECEIVABLES = f"""
WITH orders AS (SELECT * FROM ({_ORDER_VALUES}) WHERE customerNumber IS NOT NULL),
paying AS (
    SELECT p.customerNumber, COALESCE(p.amount, 0) AS amount, o.orderNumber
    FROM payments p LEFT JOIN orders o ON p.checkNumber = 'CHK-' || o.orderNumber AND o.customerNumber = p.customerNumber
),
named AS (SELECT orderNumber, SUM(amount) AS paid FROM paying WHERE orderNumber IS NOT NULL GROUP BY orderNumber),
balances AS (SELECT o.*, total - COALESCE(paid, 0) AS balance FROM orders o LEFT JOIN named USING (orderNumber)),
credits AS (
    SELECT customerNumber, GREATEST(SUM(credit), 0) AS credit FROM (
        SELECT customerNumber, -balance AS credit FROM balances WHERE balance < 0
        UNION ALL SELECT customerNumber, amount FROM paying WHERE orderNumber IS NULL
    ) GROUP BY customerNumber
),
queue AS (
    SELECT *, SUM(balance) OVER (
        PARTITION BY customerNumber ORDER BY orderDate NULLS FIRST, orderNumber ROWS UNBOUNDED PRECEDING) AS owed
    FROM balances WHERE balance > 0
)
SELECT customerNumber, orderNumber, orderDate, total AS amount,
       CAST(LEAST(balance, owed - COALESCE(credit, 0)) AS DECIMAL(18,2)) AS open_amount,
       CAST(date_diff('day', orderDate, DATE '2026-12-31') AS INTEGER) AS days_open
FROM queue LEFT JOIN credits USING (customerNumber)
WHERE owed > COALESCE(credit, 0)
"""

ALLOCATE_STOCK = WAREHOUSE + """,
wanted AS (
    SELECT product_key, order_number, date_key, CAST(SUM(COALESCE(quantity_ordered, 0)) AS BIGINT) AS units
    FROM lines GROUP BY ALL
),
queue AS (
    SELECT w.*, GREATEST(COALESCE(p.quantity_in_stock, 0), 0) AS stock,
           COALESCE(SUM(GREATEST(units, 0)) OVER (
               PARTITION BY w.product_key ORDER BY date_key NULLS FIRST, order_number
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS taken
    FROM wanted w JOIN dim_product p ON p.product_key = w.product_key
)
SELECT product_key, order_number, date_key, units AS units_ordered,
       CAST(GREATEST(LEAST(units, stock - taken), 0) AS BIGINT) AS units_allocated,
       CAST(units - GREATEST(LEAST(units, stock - taken), 0) AS BIGINT) AS units_short
FROM queue WHERE units > GREATEST(stock - taken, 0)
"""

CUSTOMER_RETENTION = WAREHOUSE + """,
sold AS (
    SELECT customer_key, date_trunc('quarter', date_key) AS quarter,
           COALESCE(quantity_ordered, 0) * COALESCE(price_each, 0) AS amount
    FROM lines WHERE date_key IS NOT NULL AND customer_key IN (SELECT customer_key FROM dim_customer)
),
firsts AS (SELECT customer_key, MIN(quarter) AS first FROM sold GROUP BY customer_key),
began AS (SELECT first, COUNT(*) AS n FROM firsts GROUP BY first)
SELECT year(first) || ' Q' || quarter(first) AS first_period, year(s.quarter) || ' Q' || quarter(s.quarter) AS period,
       COUNT(DISTINCT customer_key) AS customers, COUNT(DISTINCT customer_key) / ANY_VALUE(n) AS share,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS revenue
FROM sold s JOIN firsts USING (customer_key) JOIN began USING (first)
GROUP BY first, s.quarter
"""

# Statements by job name; a job whose rows are ordered is listed in ORDERED.
STATEMENTS: dict[str, str] = {
    "open_receivables": OPEN_RECEIVABLES,
    "allocate_stock": ALLOCATE_STOCK,
    "customer_retention": CUSTOMER_RETENTION,
    "match_unlinked_payments": MATCH_UNLINKED_PAYMENTS,
    "customer_account_statement": CUSTOMER_ACCOUNT_STATEMENT,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER,
    "dim_date": DIM_DATE,
    "dim_product": DIM_PRODUCT,
    "dim_customer": DIM_CUSTOMER,
    "dim_office": DIM_OFFICE,
    "dim_order_details": DIM_ORDER_DETAILS,
    "customers_without_office": CUSTOMERS_WITHOUT_OFFICE,
    "fact_stock_health": FACT_STOCK_HEALTH,
    "fact_city_sales": FACT_CITY_SALES,
    "fact_productline_sales": FACT_PRODUCTLINE_SALES,
    "fact_product_sales": FACT_PRODUCT_SALES,
    "fact_office_sales": FACT_OFFICE_SALES,
    "stock_status_summary": STOCK_STATUS_SUMMARY,
    "revenue_reconciliation": REVENUE_RECONCILIATION,
    "stock_health": STOCK_HEALTH,
    "city_sales_annual": CITY_SALES_ANNUAL,
    "city_sales_quarterly": CITY_SALES_QUARTERLY,
    "city_sales_semi": CITY_SALES_SEMI,
    "city_sales_country": CITY_SALES_COUNTRY,
    "city_sales_country_range": CITY_SALES_COUNTRY_RANGE,
    "city_sales_date_range": CITY_SALES_DATE_RANGE,
    "city_sales_lone_bound": CITY_SALES_LONE_BOUND,
    "city_sales_reversed_range": CITY_SALES_REVERSED_RANGE,
    "city_sales_named_quarter": CITY_SALES_NAMED_QUARTER,
    "office_sales_annual": OFFICE_SALES_ANNUAL,
    "office_sales_quarterly": OFFICE_SALES_QUARTERLY,
    "office_sales_semi": OFFICE_SALES_SEMI,
    "office_sales_country": OFFICE_SALES_COUNTRY,
    "office_sales_date_range": OFFICE_SALES_DATE_RANGE,
    "office_sales_named_quarter_year": OFFICE_SALES_NAMED_QUARTER_YEAR,
    "productline_sales_annual": PRODUCTLINE_SALES_ANNUAL,
    "productline_sales_semi": PRODUCTLINE_SALES_SEMI,
    "productline_sales_quarterly": PRODUCTLINE_SALES_QUARTERLY,
    "productline_sales_date_range": PRODUCTLINE_SALES_DATE_RANGE,
    "product_sales_annual": PRODUCT_SALES_ANNUAL,
    "product_sales_quarterly": PRODUCT_SALES_QUARTERLY,
    "product_sales_semi": PRODUCT_SALES_SEMI,
    "product_sales_date_range": PRODUCT_SALES_DATE_RANGE,
    "product_sales_named_half": PRODUCT_SALES_NAMED_HALF,
    "customer_countries": CUSTOMER_COUNTRIES,
    "order_date_bounds": ORDER_DATE_BOUNDS,
    "check_primary_key_orderdetails": CHECK_PRIMARY_KEY_ORDERDETAILS,
    "check_primary_key_payments": CHECK_PRIMARY_KEY_PAYMENTS,
    "check_primary_keys_source": CHECK_PRIMARY_KEYS_SOURCE,
    "check_foreign_keys": CHECK_FOREIGN_KEYS,
    "orphan_order_lines": ORPHAN_ORDER_LINES,
    "check_columns_source": CHECK_COLUMNS_SOURCE,
    "check_price_band": CHECK_PRICE_BAND,
    "check_single_price": CHECK_SINGLE_PRICE,
    "check_payment_amount": CHECK_PAYMENT_AMOUNT,
    "check_payment_date": CHECK_PAYMENT_DATE,
    "source_quality_audit": SOURCE_QUALITY_AUDIT,
    "data_rules_audit": DATA_RULES_AUDIT,
    "employee_reporting_chain": EMPLOYEE_REPORTING_CHAIN,
    "manager_team_revenue": MANAGER_TEAM_REVENUE,
    "warehouse_refresh": WAREHOUSE_REFRESH,
    "warehouse_refresh_strict": WAREHOUSE_REFRESH_STRICT,
    "assign_fact_ids": ASSIGN_FACT_IDS,
    "load_operational_tables": LOAD_OPERATIONAL_TABLES,
    "office_distinct_customers": OFFICE_DISTINCT_CUSTOMERS,
    "late_payments": LATE_PAYMENTS,
    "unpaid_orders_by_office": UNPAID_ORDERS_BY_OFFICE,
}

ORDERED: frozenset[str] = frozenset(
    name
    for name in STATEMENTS
    if name.startswith(("city_sales_", "office_sales_", "productline_sales_", "product_sales_"))
    or name in ("stock_health", "customer_countries", "office_distinct_customers", "late_payments", "unpaid_orders_by_office")
)
