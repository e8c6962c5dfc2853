"""Reference batch queries in DuckDB SQL, used by the tests to verify the streaming results."""

from tillhouse.plans.sql import CSV_FILE_CTES, LAYER_CTES, SALE_COLUMNS

STREAM_BRONZE_INGEST = f"""WITH {CSV_FILE_CTES}
    SELECT ingest_date, table_name, good_lines AS rows_loaded, bad_lines AS rows_quarantined
    FROM expected_files WHERE good_lines + bad_lines > 0"""

STREAM_SILVER_ORDERS = f"WITH {LAYER_CTES} SELECT DISTINCT ON (order_id) * FROM orders_cleaned ORDER BY ingest_date"

STREAM_HOURLY_ORDERS = """
    SELECT date_trunc('hour', order_date) AS hour_start, status, count(*) AS order_rows
    FROM shop_orders WHERE ingest_date::DATE - order_date::DATE BETWEEN 0 AND 30 GROUP BY ALL"""

STREAM_FACT_SALES = f"""WITH {LAYER_CTES}
    SELECT {SALE_COLUMNS}, completed_on AS ingest_date FROM sales
    WHERE abs(order_delivery::DATE - item_delivery::DATE) <= 31"""

STREAM_CURRENT_INVENTORY = f"""WITH {LAYER_CTES}
    SELECT product_id, sum(change)::BIGINT AS stock_quantity, count(*) AS movement_count,
           max("timestamp") AS last_updated
    FROM inventory_cleaned GROUP BY product_id"""

STREAM_DIM_PRODUCTS = f"""WITH {LAYER_CTES}
    SELECT DISTINCT ON (product_id) product_id, name, category, price, ingest_date AS last_ingest_date
    FROM products_cleaned ORDER BY ingest_date DESC"""

STREAM_CATEGORY_REVENUE = f"""WITH {LAYER_CTES}
    SELECT ingest_date, category, count(*) AS item_rows, sum(quantity)::BIGINT AS units, sum(amount)::DOUBLE AS revenue
    FROM valued_items LEFT JOIN dim_products USING (product_id) GROUP BY ALL"""

STREAM_STOCK_ALERTS = """
    SELECT product_id, ingest_date, line_no, "timestamp", if(balance > 0, 'in_stock', 'out_of_stock') AS alert, balance
    FROM (SELECT *, (sum(change) OVER (PARTITION BY product_id ORDER BY ingest_date, line_no))::BIGINT AS balance
          FROM (SELECT DISTINCT * FROM shop_inventory_updates)
          WHERE change <> 0 AND "timestamp"::DATE <= ingest_date::DATE AND product_id IS NOT NULL)
    WHERE (balance > 0) <> (balance - change > 0)"""
