"""Independent DuckDB SQL implementations of the maintenance queries over the archive, used as a reference in tests."""

from tillhouse.incremental import sql as incremental
from tillhouse.plans.sql import LAYER_CTES, SILVER_NAMES

_SOURCES = ("customers", "orders")
_CUSTOMER_REFERENCE_QUERIES = {
    **{
        table: f"SELECT customer_id, ingest_date FROM shop_{table}"
        for table in _SOURCES
    },
    **{
        f"{table}_cleaned": f"SELECT customer_id, ingest_date FROM {table}_cleaned"
        for table in _SOURCES
    },
    **{
        f"{table}_rejected": f"""
            SELECT customer_id, ingest_date FROM shop_{table}
            EXCEPT ALL SELECT customer_id, ingest_date FROM {table}_cleaned"""
        for table in _SOURCES
    },
    "dim_customers": "SELECT customer_id, '2025-06-11' FROM dim_customers",
    "fact_sales": "SELECT customer_id, '2025-06-11' FROM sales",
    "warehouse_fact_sales": "SELECT customer_id, '2025-06-11' FROM sales",
}

CUSTOMER_ERASURE = f"""WITH {LAYER_CTES},
    mentions(table_name, customer_id, ingest_date) AS (
        {" UNION ALL ".join(f"SELECT '{name}', * FROM ({query})" for name, query in _CUSTOMER_REFERENCE_QUERIES.items())}),
    inactive AS (
        SELECT customer_id AS erased FROM mentions WHERE table_name IN ('customers', 'orders')
        GROUP BY ALL HAVING max(ingest_date) <= '2025-02-28'),
    judged AS (
        SELECT *, erased IS NULL OR table_name NOT LIKE '%customers%' AS stays,
               if(erased IS NULL, customer_id, NULL) AS id_after
        FROM mentions LEFT JOIN inactive ON customer_id = erased)
    SELECT table_name, ingest_date, count(erased) AS rows_erased, count(*) FILTER (stays) AS rows_after,
           count(*) FILTER (stays AND id_after IS NULL) AS anonymous_rows, count(DISTINCT id_after) AS customers_after
    FROM judged GROUP BY ALL"""

_LAKE_TABLES = {
    **{table: f"FROM shop_{table}" for table in SILVER_NAMES},
    **{table: f"WITH {LAYER_CTES} FROM {table}" for table in SILVER_NAMES.values()},
    **{
        table: f"WITH {LAYER_CTES} FROM {table}"
        for table in ("dim_customers", "dim_products", "current_inventory")
    },
    "fact_sales": f"WITH {LAYER_CTES} FROM sales",
    "silver_order_details": f"WITH {LAYER_CTES} FROM orders_cleaned",
    "silver_orders_by_business_date": f"WITH {LAYER_CTES} FROM orders_cleaned",
    "dim_customers_upsert": incremental.DIM_CUSTOMERS_UPSERT,
    "dim_products_history": incremental.DIM_PRODUCTS_HISTORY,
    "orders_latest_state_merge": incremental.ORDERS_LATEST_STATE_MERGE,
    "current_inventory_incremental": incremental.CURRENT_INVENTORY_INCREMENTAL,
    "fact_sales_incremental": incremental.FACT_SALES_INCREMENTAL,
}

_CLOSED_MONTH_CTES = ", ".join(
    f"closed_{table} AS (FROM shop_{table} WHERE ingest_date <= '2025-05-31')"
    for table in SILVER_NAMES
)

LAKE_FORMAT_MIGRATION = f"WITH {_CLOSED_MONTH_CTES} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, 'orc' AS stored_format,
               (SELECT count(*) FROM ({query.replace("shop_", "closed_")})) AS rows_converted,
               (SELECT count(*) FROM ({query})) AS rows_final"""
    for name, query in _LAKE_TABLES.items()
)
