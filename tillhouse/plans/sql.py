"""What the layers' queries return, stated independently in DuckDB SQL over the archive. The tests compare both."""


def _deduplicate_sql(table: str, key: str, where: str = "true") -> str:
    return f"(SELECT DISTINCT ON (ingest_date, {key}) * FROM {table} WHERE {where} ORDER BY line_no)"


def _union_all_sql(template: str, values: dict[str, str]) -> str:
    return " UNION ALL BY NAME ".join(
        template.format(name=name, value=value) for name, value in values.items()
    )


def build_layer_ctes(bronze: str) -> str:
    """Silver and gold as common table expressions over the bronze tables `{bronze}_customers` and so on."""
    return f"""
    customers_cleaned AS (
        SELECT customer_id, name, email, trim(address, ' ') AS address, created_at, ingest_date
        FROM {_deduplicate_sql(f"{bronze}_customers", "customer_id")}
        WHERE email IS NOT NULL AND created_at <= ingest_date::DATE),
    products_cleaned AS (
        SELECT product_id, name, category, price, stock, ingest_date
        FROM {_deduplicate_sql(f"{bronze}_products", "product_id")} WHERE price > 0 AND category <> ''),
    orders_cleaned AS (
        SELECT order_id, customer_id, order_date::DATE AS order_date, status, ingest_date
        FROM {_deduplicate_sql(f"{bronze}_orders", "order_id", "status IN ('completed', 'processing')")}),
    order_items_cleaned AS (
        SELECT order_id, product_id, quantity, unit_price, quantity * unit_price AS total_price, ingest_date
        FROM {bronze}_order_items WHERE quantity > 0 AND unit_price > 0),
    inventory_cleaned AS (
        SELECT update_id, product_id, "timestamp", change, ingest_date FROM {bronze}_inventory_updates
        WHERE change <> 0 AND "timestamp"::DATE <= ingest_date::DATE),
    valued_items AS (SELECT *, quantity * unit_price::DECIMAL(24, 2) AS amount FROM order_items_cleaned),
    sales AS (
        SELECT order_id, customer_id, product_id, order_date, quantity, unit_price, total_price, status, amount,
               o.ingest_date AS order_delivery, i.ingest_date AS item_delivery,
               greatest(o.ingest_date, i.ingest_date) AS completed_on
        FROM orders_cleaned o JOIN valued_items i USING (order_id)),
    dim_customers AS (
        SELECT DISTINCT ON (customer_id) customer_id, name, email, address, created_at
        FROM customers_cleaned ORDER BY ingest_date DESC),
    dim_products AS (
        SELECT DISTINCT ON (product_id) product_id, name, category, price
        FROM products_cleaned ORDER BY ingest_date DESC),
    current_inventory AS (
        SELECT product_id, sum(change)::BIGINT AS stock_quantity, max("timestamp") AS last_updated
        FROM inventory_cleaned GROUP BY product_id)"""


LAYER_CTES = build_layer_ctes("shop")

SALE_COLUMNS = "order_id, customer_id, product_id, order_date, quantity, unit_price, total_price, status"

# The fields of each kind of file, with their types.
FILE_FIELDS = {
    "customers": "customer_id string, name string, email string, address string, created_at date",
    "products": "product_id string, name string, category string, price double, stock int",
    "orders": "order_id string, customer_id string, order_date timestamp, status string",
    "order_items": "order_id string, product_id string, quantity int, unit_price double, total_price double",
    "inventory_updates": "update_id string, product_id string, timestamp timestamp, change int",
}
FIELDS = {
    table: [tuple(field.split()) for field in fields.split(", ")]
    for table, fields in FILE_FIELDS.items()
}

SILVER_NAMES = {
    "customers": "customers_cleaned",
    "products": "products_cleaned",
    "orders": "orders_cleaned",
    "order_items": "order_items_cleaned",
    "inventory_updates": "inventory_cleaned",
}

_DECLARED_COLUMN_VALUES = ", ".join(
    f"('{table}', {position}, '{name}', '{kind}')"
    for table, fields in FIELDS.items()
    for position, (name, kind) in enumerate(fields, start=1)
)


def _build_typed_csv_cte(table: str) -> str:
    values = ", ".join(
        f"""try_cast(fields[{position}] AS {kind}) AS "{name}" """
        for position, (name, kind) in enumerate(FIELDS[table], start=1)
    )
    return f"csv_{table} AS (SELECT {values}, ingest_date, line_no FROM judged WHERE good AND table_name = '{table}')"


CSV_FILE_CTES = rf"""
    declared(table_name, column_position, column_name, declared_type) AS (VALUES {_DECLARED_COLUMN_VALUES}),
    lines AS (
        SELECT *, line_no = min(line_no) OVER file AS is_header, arg_min(line_text, line_no) OVER file AS header,
               [nullif(if(regexp_full_match(field, '".*"'), replace(field[2:-2], '""', '"'), field), '')
                FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|"[^"]*|[^,]*),', 1)] AS fields
        FROM landing_lines WINDOW file AS (PARTITION BY ingest_date, table_name)),
    body AS (SELECT * FROM lines WHERE NOT is_header AND trim(line_text, ' ') <> ''),
    cells AS (
        SELECT *, [
            if(regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS INT) IS NOT NULL, 'int', ''),
            if(regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL, 'bigint', ''),
            if(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)'), 'double', ''),
            if(strftime(try_cast(cell AS DATE), '%Y-%m-%d') = cell, 'date', ''),
            if(strftime(try_cast(cell AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = cell, 'timestamp', ''),
            'string'] AS fits
        FROM (SELECT *, unnest(fields) AS cell, generate_subscripts(fields, 1) AS column_position FROM body)
        WHERE cell IS NOT NULL),
    mistyped AS (
        SELECT DISTINCT ingest_date, table_name, line_no, true AS has_bad_value
        FROM cells JOIN declared USING (table_name, column_position) WHERE NOT list_contains(fits, declared_type)),
    judged AS (
        SELECT *, len(fields) = width AND has_bad_value IS NULL AS good
        FROM body JOIN (SELECT table_name, count(*) AS width FROM declared GROUP BY ALL) USING (table_name)
        LEFT JOIN mistyped USING (ingest_date, table_name, line_no)),
    {", ".join(map(_build_typed_csv_cte, FIELDS))},
    runs AS (SELECT DISTINCT ingest_date AS run_date FROM landing_lines),
    expected_files AS (
        SELECT ingest_date, table_name, delivered IS NOT NULL AS delivered,
               coalesce(good_lines, 0) AS good_lines, coalesce(bad_lines, 0) AS bad_lines
        FROM (SELECT run_date AS ingest_date, unnest({list(FIELDS)}) AS table_name FROM runs)
        LEFT JOIN (SELECT ingest_date, table_name, true AS delivered FROM lines WHERE is_header)
            USING (ingest_date, table_name)
        LEFT JOIN (
            SELECT ingest_date, table_name,
                   count(*) FILTER (good) AS good_lines, count(*) FILTER (NOT good) AS bad_lines
            FROM judged GROUP BY ALL) USING (ingest_date, table_name)),
    inferred AS (
        SELECT ingest_date, table_name, h.column_position::INT AS column_position, column_name,
               coalesce(narrowest, 'string') AS inferred_type, declared_type,
               inferred_type IS DISTINCT FROM declared_type AS drifted
        FROM (SELECT ingest_date, table_name, unnest(fields) AS column_name,
                     generate_subscripts(fields, 1) AS column_position FROM lines WHERE is_header) h
        LEFT JOIN (
            SELECT ingest_date, table_name, column_position, CASE
                WHEN bool_and('int' IN fits) THEN 'int' WHEN bool_and('bigint' IN fits) THEN 'bigint'
                WHEN bool_and('double' IN fits) THEN 'double' WHEN bool_and('date' IN fits) THEN 'date'
                WHEN bool_and('timestamp' IN fits) THEN 'timestamp' END AS narrowest
            FROM cells WHERE line_text <> header GROUP BY ALL) USING (ingest_date, table_name, column_position)
        LEFT JOIN declared USING (table_name, column_name))"""

CSV_LAYER_CTES = f"{CSV_FILE_CTES}, {build_layer_ctes('csv')}"

BRONZE_STAGE = f"""WITH {CSV_FILE_CTES}
    SELECT ingest_date, table_name, if(delivered, 'loaded', 'missing') AS status,
           good_lines AS rows_loaded, bad_lines AS rows_quarantined
    FROM expected_files"""

BRONZE_CSV_RECORDS = f"""WITH {CSV_FILE_CTES}
    SELECT table_name, ingest_date, customer_id, product_id, order_id, update_id, name, email, address, created_at,
           category, price, stock, order_date, status, quantity, unit_price, total_price, "timestamp", change
    FROM ({_union_all_sql("SELECT '{name}' AS table_name, * FROM csv_{name}", SILVER_NAMES)})"""

BRONZE_BAD_LINES = f"WITH {CSV_FILE_CTES} SELECT ingest_date, table_name, line_text FROM judged WHERE NOT good"

CSV_SCHEMA_INFERENCE = f"WITH {CSV_FILE_CTES} SELECT * FROM inferred"

SCHEMA_ENFORCED_APPEND = f"""WITH {CSV_FILE_CTES},
    verdicts AS (
        SELECT ingest_date, table_name, NOT bool_or(drifted) AS accepted, count(*) AS header_width,
               coalesce(string_agg(column_name, ',' ORDER BY column_position) FILTER (drifted), '') AS conflicts
        FROM inferred GROUP BY ALL),
    offered AS (
        SELECT ingest_date, table_name, len(fields) AS header_width, count(*) AS line_count
        FROM body WHERE line_text <> header GROUP BY ALL),
    history AS ({_union_all_sql("SELECT '{name}' AS table_name, count(*) AS rows_before FROM shop_{name}", SILVER_NAMES)})
    SELECT ingest_date, table_name, accepted, conflicts, if(accepted, coalesce(line_count, 0), 0) AS rows_added,
           (rows_before + sum(rows_added) OVER (PARTITION BY table_name ORDER BY ingest_date))::BIGINT AS table_rows
    FROM verdicts LEFT JOIN offered USING (ingest_date, table_name, header_width) JOIN history USING (table_name)"""

SILVER_CUSTOMERS = f"WITH {LAYER_CTES} SELECT * FROM customers_cleaned"
SILVER_PRODUCTS = f"WITH {LAYER_CTES} SELECT * FROM products_cleaned"
SILVER_ORDERS = f"WITH {LAYER_CTES} SELECT * FROM orders_cleaned"
SILVER_ORDER_ITEMS = f"WITH {LAYER_CTES} SELECT * FROM order_items_cleaned"
SILVER_INVENTORY = f"WITH {LAYER_CTES} SELECT * FROM inventory_cleaned"

_ROWS_KEPT = _union_all_sql(
    "SELECT '{name}' AS table_name, ingest_date, count(*) AS kept FROM {value} GROUP BY ingest_date",
    SILVER_NAMES,
)
_ROWS_DELIVERED = _union_all_sql(
    """SELECT '{name}' AS table_name, '{value}' AS target, ingest_date, count(*) AS rows_in
       FROM shop_{name} GROUP BY ingest_date""",
    SILVER_NAMES,
)

SILVER_STAGE = f"""WITH {LAYER_CTES}
    SELECT target AS table_name, ingest_date, rows_in, coalesce(kept, 0) AS rows_kept,
           rows_in - rows_kept AS rows_dropped
    FROM ({_ROWS_DELIVERED}) LEFT JOIN ({_ROWS_KEPT}) USING (table_name, ingest_date)"""

QUARANTINE_REJECTED_ROWS = """
    SELECT * FROM (
        SELECT 'customers' AS table_name, ingest_date, line_no, customer_id AS record_id,
               if(row_number() OVER (PARTITION BY ingest_date, customer_id ORDER BY line_no) > 1, 'duplicate_key',
                  concat_ws(',', if(created_at <= ingest_date::DATE, NULL, 'created_in_future'),
                                 if(email IS NULL, 'email_missing', NULL))) AS reasons
        FROM shop_customers
        UNION ALL
        SELECT 'products', ingest_date, line_no, product_id,
               if(row_number() OVER (PARTITION BY ingest_date, product_id ORDER BY line_no) > 1, 'duplicate_key',
                  concat_ws(',', if(category <> '', NULL, 'category_empty'), if(price > 0, NULL, 'price_not_positive')))
        FROM shop_products
        UNION ALL
        SELECT 'orders', ingest_date, line_no, order_id, CASE
            WHEN NOT kept THEN 'status_not_kept'
            WHEN row_number() OVER (PARTITION BY ingest_date, order_id, kept ORDER BY line_no) > 1
            THEN 'duplicate_key' END
        FROM (SELECT *, coalesce(status IN ('completed', 'processing'), false) AS kept FROM shop_orders)
        UNION ALL
        SELECT 'order_items', ingest_date, line_no, order_id,
               concat_ws(',', if(quantity > 0, NULL, 'quantity_not_positive'),
                              if(unit_price > 0, NULL, 'unit_price_not_positive'))
        FROM shop_order_items
        UNION ALL
        SELECT 'inventory_updates', ingest_date, line_no, update_id,
               concat_ws(',', if(change <> 0, NULL, 'change_zero'),
                              if("timestamp"::DATE <= ingest_date::DATE, NULL, 'ts_after_cutoff'))
        FROM shop_inventory_updates)
    WHERE reasons <> ''"""

SILVER_ORDER_DETAILS = f"""WITH {LAYER_CTES}
    SELECT order_id, o.ingest_date, order_date, status, customer_id, name AS customer_name, email AS customer_email,
           count(quantity) AS item_count, coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(amount), 0)::DOUBLE AS order_total, list_sort(list_distinct(list(product_id))) AS product_ids
    FROM orders_cleaned o LEFT JOIN dim_customers USING (customer_id) LEFT JOIN valued_items USING (order_id)
    GROUP BY ALL"""

SILVER_ORDERS_BY_BUSINESS_DATE = f"""WITH {LAYER_CTES}
    SELECT order_date, count(*) AS row_count, count(DISTINCT order_id) AS order_count,
           min(ingest_date) AS first_ingest_date, max(ingest_date) AS last_ingest_date
    FROM orders_cleaned GROUP BY order_date"""

BACKFILL_DATE_RANGE = f"""WITH {LAYER_CTES},
    days AS (
        SELECT strftime(unnest(generate_series(DATE '2025-03-01', DATE '2025-06-11', INTERVAL 1 DAY)), '%Y-%m-%d')
            AS ingest_date)
    SELECT ingest_date, CASE WHEN ingest_date NOT IN (SELECT ingest_date FROM shop_orders) THEN 'no_delivery'
                             WHEN ingest_date <= '2025-03-31' THEN 'already_done' ELSE 'processed' END AS outcome,
           (SELECT count(*) FROM orders_cleaned o WHERE o.ingest_date = days.ingest_date) AS silver_rows
    FROM days"""

GOLD_FACT_SALES = (
    f"WITH {LAYER_CTES} SELECT {SALE_COLUMNS}, '2025-06-11' AS ingest_date FROM sales"
)
GOLD_DIM_CUSTOMERS = (
    f"WITH {LAYER_CTES} SELECT *, '2025-06-11' AS ingest_date FROM dim_customers"
)
GOLD_DIM_PRODUCTS = (
    f"WITH {LAYER_CTES} SELECT *, '2025-06-11' AS ingest_date FROM dim_products"
)
GOLD_CURRENT_INVENTORY = (
    f"WITH {LAYER_CTES} SELECT *, '2025-06-11' AS ingest_date FROM current_inventory"
)

GOLD_STAGE = f"""WITH {LAYER_CTES}
    SELECT table_name, '2025-06-11' AS ingest_date, count(*) AS row_count
    FROM (SELECT 'fact_sales' AS table_name FROM sales
          UNION ALL SELECT 'dim_customers' FROM dim_customers
          UNION ALL SELECT 'dim_products' FROM dim_products
          UNION ALL SELECT 'current_inventory' FROM current_inventory)
    GROUP BY table_name"""

WAREHOUSE_EXPORT = f"""WITH {LAYER_CTES}, runs(run_date) AS (VALUES ('2025-06-09'), ('2025-06-11'))
    SELECT target_table, run_date AS ingest_date, count(*) AS row_count, sum(amount)::DOUBLE AS control_total
    FROM (SELECT 'fact_sales' AS target_table, run_date, amount FROM runs JOIN sales ON completed_on <= run_date
          UNION ALL
          SELECT 'dim_product', run_date, arg_max(price, ingest_date)::DECIMAL(24, 2)
          FROM runs JOIN products_cleaned ON ingest_date <= run_date GROUP BY run_date, product_id
          UNION ALL
          SELECT 'current_inventory', run_date, sum(change)::DECIMAL(24, 2)
          FROM runs JOIN inventory_cleaned ON ingest_date <= run_date GROUP BY run_date, product_id)
    GROUP BY ALL"""

WAREHOUSE_RECONCILIATION = f"""WITH {LAYER_CTES}
    SELECT *, expected_rows AS actual_rows, true AS contents_match
    FROM (SELECT 'fact_sales' AS target_table, count(*) AS expected_rows FROM sales
          UNION ALL SELECT 'dim_product', count(*) FROM dim_products
          UNION ALL SELECT 'current_inventory', count(*) FROM current_inventory)"""

DAILY_RUN_END_TO_END = f"""WITH {CSV_LAYER_CTES}
    SELECT {SALE_COLUMNS}, run_date AS ingest_date FROM runs JOIN sales ON completed_on <= run_date"""

_HISTORY_AND_CSV_CTES = ", ".join(f"""lake_{table} AS (
        SELECT * FROM shop_{table}
        WHERE ingest_date NOT IN (SELECT ingest_date FROM landing_lines WHERE table_name = '{table}')
        UNION ALL BY NAME SELECT * FROM csv_{table})""" for table in FIELDS)

DAILY_RUN_ON_HISTORY = f"""WITH {CSV_FILE_CTES}, {_HISTORY_AND_CSV_CTES}, {build_layer_ctes("lake")}
    SELECT *, (SELECT max(run_date) FROM runs) AS ingest_date FROM dim_customers"""

RUN_METRICS = f"""WITH {CSV_LAYER_CTES}
    SELECT ingest_date, stage, table_name, rows_in, rows_kept, rows_in - rows_kept AS rows_rejected,
           NOT delivered AS failed
    FROM (SELECT *, 'bronze' AS stage, good_lines + bad_lines AS rows_in, good_lines AS rows_kept FROM expected_files
          UNION ALL BY NAME
          SELECT *, 'silver' AS stage, good_lines AS rows_in, coalesce(kept, 0) AS rows_kept
          FROM expected_files LEFT JOIN ({_ROWS_KEPT}) USING (table_name, ingest_date))"""
