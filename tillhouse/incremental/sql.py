"""Full-rebuild reference queries in DuckDB SQL. Tests compare their results with the incremental loads."""

from tillhouse.plans.sql import LAYER_CTES, SALE_COLUMNS

DIM_CUSTOMERS_UPSERT = f"""WITH {LAYER_CTES}
    SELECT * FROM dim_customers
    JOIN (SELECT customer_id, min(ingest_date) AS first_ingest_date, max(ingest_date) AS last_ingest_date
          FROM customers_cleaned GROUP BY customer_id) USING (customer_id)"""

ORDERS_LATEST_STATE_MERGE = """
    SELECT order_id, customer_id, order_date::DATE AS order_date, status, ingest_date AS last_ingest_date
    FROM (SELECT DISTINCT ON (order_id) * FROM shop_orders ORDER BY ingest_date DESC, line_no)
    WHERE status IN ('completed', 'processing')"""

FACT_SALES_INCREMENTAL = (
    f"WITH {LAYER_CTES} SELECT {SALE_COLUMNS}, completed_on AS ingest_date FROM sales"
)

CURRENT_INVENTORY_INCREMENTAL = """
    SELECT product_id, sum(change)::BIGINT AS stock_quantity, count(*) AS update_count, max("timestamp") AS last_updated
    FROM (SELECT DISTINCT ON (update_id) * FROM shop_inventory_updates
          WHERE change <> 0 AND "timestamp"::DATE <= ingest_date::DATE ORDER BY ingest_date, line_no)
    GROUP BY product_id"""

DIM_PRODUCTS_HISTORY = f"""WITH {LAYER_CTES},
    starts AS (
        SELECT * FROM products_cleaned WINDOW product AS (PARTITION BY product_id ORDER BY ingest_date)
        QUALIFY name IS DISTINCT FROM lag(name) OVER product OR category IS DISTINCT FROM lag(category) OVER product
            OR price IS DISTINCT FROM lag(price) OVER product)
    SELECT product_id, (row_number() OVER product)::INT AS version, name, category, price,
           ingest_date::DATE AS valid_from, lead(ingest_date::DATE) OVER product AS valid_to,
           valid_to IS NULL AS is_current
    FROM starts WINDOW product AS (PARTITION BY product_id ORDER BY ingest_date)"""

GOLD_VERSION_DIFF = f"""WITH {LAYER_CTES},
    earlier AS (
        SELECT DISTINCT ON (customer_id) * FROM customers_cleaned
        WHERE ingest_date <= '2025-05-31' ORDER BY ingest_date DESC)
    SELECT n.customer_id, if(o.customer_id IS NULL, 'insert', 'update') AS change_type,
           if(change_type = 'insert', NULL, concat_ws(',',
               if(o.name IS DISTINCT FROM n.name, 'name', NULL), if(o.email IS DISTINCT FROM n.email, 'email', NULL),
               if(o.address IS DISTINCT FROM n.address, 'address', NULL),
               if(o.created_at IS DISTINCT FROM n.created_at, 'created_at', NULL))) AS changed_columns,
           o.email AS old_email, n.email AS new_email, o.address AS old_address, n.address AS new_address
    FROM dim_customers n LEFT JOIN earlier o ON n.customer_id = o.customer_id
    WHERE changed_columns IS DISTINCT FROM ''"""
