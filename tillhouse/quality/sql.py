"""What the quality reports return, stated independently in DuckDB SQL over the archive. The tests compare both."""

from tillhouse.plans.sql import FIELDS, LAYER_CTES, SILVER_NAMES

_VIOLATIONS = [
    ("customers", "email_missing", "email IS NULL"),
    (
        "customers",
        "created_in_future",
        "created_at IS NULL OR created_at > ingest_date::DATE",
    ),
    ("customers", "address_untrimmed", "address LIKE ' %' OR address LIKE '% '"),
    ("products", "price_not_positive", "price IS NULL OR price <= 0"),
    ("products", "category_empty", "category IS NULL OR category = ''"),
    (
        "orders",
        "status_not_kept",
        "status IS NULL OR status NOT IN ('completed', 'processing')",
    ),
    ("orders", "order_in_future", "order_date::DATE > ingest_date::DATE"),
    ("order_items", "quantity_not_positive", "quantity IS NULL OR quantity <= 0"),
    ("order_items", "unit_price_not_positive", "unit_price IS NULL OR unit_price <= 0"),
    (
        "order_items",
        "total_mismatch",
        "total_price::DECIMAL(24, 2) <> quantity * unit_price::DECIMAL(24, 2)",
    ),
    ("inventory_updates", "change_zero", "change IS NULL OR change = 0"),
    (
        "inventory_updates",
        "ts_after_cutoff",
        '"timestamp" IS NULL OR "timestamp"::DATE > ingest_date::DATE',
    ),
]

DQ_RULE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, ingest_date, '{rule}' AS rule, count(*) FILTER ({violated}) AS violations,
               count(*) AS row_count
        FROM shop_{table} GROUP BY ingest_date"""
    for table, rule, violated in _VIOLATIONS
)

DQ_RULE_ANOMALIES = f"""WITH counts AS ({DQ_RULE_COUNTS}),
    rated AS (
        SELECT *, (SELECT (sum(e.violations) + 1) / (sum(e.row_count) + 2) FROM counts e
                   WHERE e.table_name = c.table_name AND e.rule = c.rule
                       AND e.ingest_date < c.ingest_date) AS usual_rate
        FROM counts c)
    SELECT *, (violations - row_count * usual_rate) / sqrt(row_count * usual_rate * (1 - usual_rate)) AS deviations,
           coalesce(deviations > 4, false) AS is_anomaly
    FROM rated"""

_RELATIONS = [
    *(("bronze", table, f"shop_{table}") for table in FIELDS),
    *(("silver", table, table) for table in SILVER_NAMES.values()),
    *(
        ("gold", table, table)
        for table in ("dim_customers", "dim_products", "current_inventory")
    ),
    ("gold", "fact_sales", "sales"),
]

TABLE_ROW_COUNTS = f"WITH {LAYER_CTES} " + " UNION ALL ".join(
    f"SELECT '{layer}' AS layer, '{table}' AS table_name, count(*) AS row_count FROM {relation}"
    for layer, table, relation in _RELATIONS
)

DQ_DUPLICATE_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {fields[0][0]} AS record_id, count(*) AS row_count,
               count(DISTINCT ingest_date) AS delivery_count,
               count(DISTINCT row({", ".join(f"t.{name}" for name, _ in fields)})) AS version_count,
               min(ingest_date) AS first_ingest_date, max(ingest_date) AS last_ingest_date
        FROM shop_{table} t GROUP BY record_id HAVING count(*) > 1"""
    for table, fields in FIELDS.items()
    if table != "order_items"
)

DQ_ARRIVAL_LAG = """
    WITH dated AS (
        SELECT *, ingest_date::DATE - business_date AS lag
        FROM (SELECT 'orders' AS table_name, ingest_date, order_date::DATE AS business_date FROM shop_orders
              UNION ALL SELECT 'inventory_updates', ingest_date, "timestamp"::DATE FROM shop_inventory_updates)),
    deliveries AS (
        SELECT *, lag(ingest_date::DATE) OVER (PARTITION BY table_name ORDER BY ingest_date) AS previous
        FROM (SELECT DISTINCT table_name, ingest_date FROM dated))
    SELECT table_name, ingest_date, count(*) AS row_count, count(*) FILTER (business_date IS NULL) AS undated_rows,
           count(*) FILTER (lag < 0) AS future_rows, count(*) FILTER (business_date <= previous) AS late_rows,
           median(lag) FILTER (lag >= 0) AS median_lag_days, (max(lag) FILTER (lag >= 0))::INT AS max_lag_days
    FROM dated JOIN deliveries USING (table_name, ingest_date) GROUP BY ALL"""

_DELIVERIES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, ingest_date::DATE AS delivered_on, count(*) AS n FROM shop_{table} GROUP BY 2"
    for table in FIELDS
)

DQ_DELIVERY_CALENDAR = f"""
    WITH deliveries AS ({_DELIVERIES}),
    calendar AS (
        SELECT unnest({list(FIELDS)}) AS table_name, calendar_date
        FROM (SELECT unnest(generate_series(min(delivered_on), max(delivered_on), INTERVAL 1 DAY))::DATE
                  AS calendar_date FROM deliveries))
    SELECT c.table_name, calendar_date, coalesce(max(n) FILTER (delivered_on = calendar_date), 0) AS row_count,
           row_count = 0 AS missing, (calendar_date - max(delivered_on))::INT AS days_stale,
           arg_max(n, delivered_on) FILTER (delivered_on < calendar_date) AS previous_row_count
    FROM calendar c LEFT JOIN deliveries d ON c.table_name = d.table_name AND delivered_on <= calendar_date
    GROUP BY c.table_name, calendar_date"""

DQ_ORPHAN_ITEMS = f"""WITH {LAYER_CTES}
    SELECT order_id, product_id, quantity, total_price, ingest_date,
           if(order_id IN (SELECT order_id FROM shop_orders), 'order_filtered', 'order_missing') AS cause
    FROM order_items_cleaned ANTI JOIN orders_cleaned USING (order_id)"""

DQ_FACT_FANOUT = f"""WITH {LAYER_CTES},
    resent AS (
        SELECT order_id, count(*) AS delivery_count, arg_min(status, ingest_date) AS first_status,
               arg_max(status, ingest_date) AS last_status
        FROM orders_cleaned GROUP BY order_id HAVING count(*) > 1)
    SELECT resent.*, count(amount) AS item_rows, (delivery_count - 1) * count(amount) AS excess_rows,
           coalesce(sum((delivery_count - 1)::INT * amount), 0)::DOUBLE AS excess_revenue
    FROM resent LEFT JOIN valued_items USING (order_id) GROUP BY order_id, delivery_count, first_status, last_status"""

DQ_MISSING_DIMENSIONS = f"WITH {LAYER_CTES} " + " UNION ALL ".join(
    f"""SELECT '{kind}' AS dimension, {kind}_id AS missing_id,
               CASE WHEN {kind}_id IS NULL THEN 'null_id'
                    WHEN {kind}_id IN (SELECT {kind}_id FROM shop_{kind}s) THEN 'rejected'
                    ELSE 'never_delivered' END AS cause,
               count(*) AS fact_rows, sum(amount)::DOUBLE AS revenue
        FROM sales ANTI JOIN dim_{kind}s USING ({kind}_id) GROUP BY {kind}_id"""
    for kind in ("customer", "product")
)

DQ_REVENUE_RECONCILIATION = f"""WITH {LAYER_CTES},
    items AS (
        SELECT ingest_date, coalesce(quantity > 0 AND unit_price > 0, false) AS valid,
               coalesce(total_price, 0)::DECIMAL(24, 2) AS stated, quantity * unit_price::DECIMAL(24, 2) AS amount,
               (SELECT count(*)::INT FROM orders_cleaned o WHERE o.order_id = i.order_id) AS matches
        FROM shop_order_items i)
    SELECT ingest_date, sum(stated)::DOUBLE AS delivered_amount, sum(if(valid, 0, stated))::DOUBLE AS rejected_amount,
           sum(if(valid, amount - stated, 0))::DOUBLE AS recompute_amount,
           sum(if(valid AND matches = 0, amount, 0))::DOUBLE AS orphan_amount,
           sum(if(valid AND matches > 1, amount * (matches - 1), 0))::DOUBLE AS fanout_amount,
           sum(if(valid, amount * matches, 0))::DOUBLE AS fact_amount
    FROM items GROUP BY ingest_date"""

DQ_PRICE_AGAINST_CATALOG = f"""WITH {LAYER_CTES}
    SELECT product_id, count(*) AS item_rows, count(*) FILTER (gap IS NULL) AS unlisted_rows,
           count(*) FILTER (gap < 0) AS below_rows, count(*) FILTER (gap > 0) AS above_rows,
           coalesce(sum(quantity * gap), 0)::DOUBLE AS price_gap
    FROM (SELECT i.product_id, quantity, unit_price::DECIMAL(24, 2) - price::DECIMAL(24, 2) AS gap
          FROM order_items_cleaned i
          ASOF LEFT JOIN products_cleaned p ON i.product_id = p.product_id AND i.ingest_date >= p.ingest_date)
    GROUP BY product_id"""

EXACT_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
               count(*) - count(t.{name}) AS null_count,
               {f"max(length(t.{name}))" if kind == "string" else "NULL"}::INT AS max_length,
               count(DISTINCT t.{name}) AS distinct_values
        FROM shop_{table} t"""
    for table, fields in FIELDS.items()
    for name, kind in fields
)

EXACT_KEY_COUNTS = """
    SELECT table_name, key_value, count(*) AS key_rows,
           sum(count(*)) OVER (PARTITION BY table_name)::BIGINT AS total_rows
    FROM (SELECT 'order_items' AS table_name, product_id AS key_value FROM shop_order_items
          UNION ALL SELECT 'orders', customer_id FROM shop_orders
          UNION ALL SELECT 'inventory_updates', product_id FROM shop_inventory_updates)
    WHERE key_value IS NOT NULL GROUP BY table_name, key_value"""
