"""What the business reports return, stated independently in DuckDB SQL over the archive. The tests compare both."""

from tillhouse.plans.sql import LAYER_CTES, SALE_COLUMNS

_MONTH_EXPR = "date_trunc('month', order_date)::DATE"

_BUYERS_CTE = """
    attributed AS (SELECT * FROM sales WHERE customer_id IS NOT NULL AND order_date <= DATE '2025-06-11'),
    buyers AS (
        SELECT customer_id, (DATE '2025-06-11' - max(order_date))::INT AS recency_days,
               count(DISTINCT order_id) AS order_count, sum(amount)::DOUBLE AS revenue
        FROM attributed GROUP BY customer_id)"""

_BASKETS_CTE = """
    baskets AS (SELECT DISTINCT order_id, product_id FROM sales WHERE product_id IS NOT NULL),
    popularity AS (SELECT product_id, count(*) AS in_baskets FROM baskets GROUP BY product_id),
    total AS (SELECT count(DISTINCT order_id) AS n FROM baskets)"""

_LEDGER_CTE = """
    ledger AS (
        SELECT product_id, "timestamp", count(*) AS movement_count, sum(change)::BIGINT AS net_change,
               (sum(sum(change)) OVER (PARTITION BY product_id ORDER BY "timestamp"))::BIGINT AS balance
        FROM inventory_cleaned WHERE product_id IS NOT NULL GROUP BY product_id, "timestamp")"""

STAR_REVENUE_BY_CATEGORY_MONTH = f"""WITH {LAYER_CTES}
    SELECT category, year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
           sum(amount)::DOUBLE AS revenue, count(DISTINCT order_id) AS order_count
    FROM sales JOIN dim_customers USING (customer_id) JOIN dim_products USING (product_id) GROUP BY ALL"""

SALES_CUBE = f"""WITH {LAYER_CTES}
    SELECT grouping(category, month_start, status)::INT AS grouping_level, category, month_start, status,
           sum(amount)::DOUBLE AS revenue, sum(quantity)::BIGINT AS units, count(DISTINCT order_id) AS order_count,
           count(DISTINCT customer_id) AS customer_count
    FROM (SELECT *, {_MONTH_EXPR} AS month_start FROM sales LEFT JOIN dim_products USING (product_id))
    GROUP BY CUBE (category, month_start, status) HAVING count(*) > 0"""

DAILY_SALES_TREND = f"""WITH {LAYER_CTES},
    calendar AS (
        SELECT unnest(generate_series(min(order_date), DATE '2025-06-11', INTERVAL 1 DAY))::DATE AS order_date
        FROM sales),
    days AS (
        SELECT order_date, coalesce(sum(amount), 0) AS amount, count(DISTINCT order_id) AS order_count
        FROM calendar LEFT JOIN sales USING (order_date) GROUP BY order_date)
    SELECT order_date, amount::DOUBLE AS revenue, order_count,
           (sum(amount) OVER (ORDER BY order_date ROWS 6 PRECEDING))::DOUBLE AS revenue_7d,
           (sum(amount) OVER (PARTITION BY {_MONTH_EXPR} ORDER BY order_date))::DOUBLE AS revenue_mtd,
           amount::DOUBLE / nullif(lag(amount, 7) OVER (ORDER BY order_date), 0) AS week_ratio
    FROM days"""

TOP_PRODUCTS_BY_CATEGORY = f"""WITH {LAYER_CTES},
    monthly AS (
        SELECT category, {_MONTH_EXPR} AS month_start, product_id, name,
               sum(quantity)::BIGINT AS units, sum(amount) AS amount
        FROM sales JOIN dim_products USING (product_id) WHERE order_date IS NOT NULL GROUP BY ALL)
    SELECT category, month_start,
           (row_number() OVER (PARTITION BY category, month_start ORDER BY amount DESC, product_id))::INT AS sales_rank,
           product_id, name, units, amount::DOUBLE AS revenue,
           amount::DOUBLE / sum(amount) OVER (PARTITION BY category, month_start) AS revenue_share
    FROM monthly QUALIFY sales_rank <= 10"""

PRODUCT_ABC_CLASSES = f"""WITH {LAYER_CTES},
    ranked AS (
        SELECT *, row_number() OVER best AS sales_rank, sum(amount) OVER best AS so_far, sum(amount) OVER () AS total
        FROM (SELECT product_id, sum(amount) AS amount FROM sales WHERE product_id IS NOT NULL GROUP BY product_id)
        WINDOW best AS (ORDER BY amount DESC, product_id))
    SELECT product_id, amount::DOUBLE AS revenue, sales_rank, so_far::DOUBLE / total AS cumulative_share,
           CASE WHEN 100 * (so_far - amount) < 80 * total THEN 'A'
                WHEN 100 * (so_far - amount) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
    FROM ranked"""

SORTED_ORDER_VALUES = f"""WITH {LAYER_CTES}
    SELECT month_start, list_sort(list(order_value)) AS order_values
    FROM (SELECT {_MONTH_EXPR} AS month_start, order_id, sum(amount)::DOUBLE AS order_value
          FROM sales WHERE order_date IS NOT NULL GROUP BY ALL)
    GROUP BY month_start"""

ORDER_STATUS_MIX = """
    SELECT date_trunc('week', order_date)::DATE AS week_start, count(*) AS order_count,
           count(*) FILTER (status = 'completed') AS completed, count(*) FILTER (status = 'processing') AS processing,
           count(*) FILTER (status = 'canceled') AS canceled,
           count(*) FILTER (status IS NULL OR status NOT IN ('completed', 'processing', 'canceled')) AS other_status,
           canceled / order_count AS cancel_rate
    FROM (SELECT DISTINCT ON (order_id) * FROM shop_orders ORDER BY ingest_date DESC, line_no) GROUP BY week_start"""

CUSTOMER_VALUE_SUMMARY = f"""WITH {LAYER_CTES},
    favourites AS (
        SELECT DISTINCT ON (customer_id) customer_id, product_id AS top_product_id
        FROM (SELECT customer_id, product_id, sum(quantity) AS units
              FROM sales WHERE product_id IS NOT NULL GROUP BY ALL)
        ORDER BY units DESC, product_id)
    SELECT customer_id, count(DISTINCT order_id) AS order_count, count(DISTINCT product_id) AS product_count,
           coalesce(sum(amount), 0)::DOUBLE AS revenue, revenue / nullif(order_count, 0) AS average_order_value,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date, top_product_id
    FROM dim_customers LEFT JOIN sales USING (customer_id) LEFT JOIN favourites USING (customer_id)
    GROUP BY customer_id, top_product_id"""

BUYER_MEASURES = f"WITH {LAYER_CTES}, {_BUYERS_CTE} SELECT * FROM buyers"

CUSTOMER_RFM_SCORES = f"""WITH {LAYER_CTES}, {_BUYERS_CTE}
    SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
              (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS f_score,
              (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS m_score
    FROM buyers"""

COHORT_RETENTION = f"""WITH {LAYER_CTES}, {_BUYERS_CTE},
    visits AS (
        SELECT *, {_MONTH_EXPR} AS month, min({_MONTH_EXPR}) OVER (PARTITION BY customer_id) AS cohort_month FROM attributed),
    grid AS (
        SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
               unnest(generate_series(cohort_month, DATE '2025-06-01', INTERVAL 1 MONTH))::DATE AS month
        FROM visits GROUP BY cohort_month)
    SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS month_offset, cohort_size,
           count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
           coalesce(sum(amount), 0)::DOUBLE AS revenue
    FROM grid LEFT JOIN visits USING (cohort_month, month) GROUP BY cohort_month, month, cohort_size"""

EXACT_DISTINCT_BUYERS = f"""WITH {LAYER_CTES}, {_BUYERS_CTE}
    SELECT day AS order_date, count(*) FILTER (s.order_date = day) AS sale_rows,
           count(DISTINCT customer_id) FILTER (s.order_date = day) AS buyers_day,
           count(DISTINCT customer_id) FILTER (s.order_date > day - 30) AS buyers_30d,
           count(DISTINCT customer_id) AS buyers_to_date
    FROM (SELECT DISTINCT order_date AS day FROM attributed) JOIN attributed s ON s.order_date <= day GROUP BY day"""

CUSTOMER_IDENTITY_CLUSTERS = f"""WITH RECURSIVE {LAYER_CTES},
    people AS (
        SELECT customer_id, nullif(lower(trim(COLUMNS('^(email|name|address)$'), ' ')), '') AS "\\1"
        FROM dim_customers),
    personal AS (SELECT * FROM people WHERE email LIKE '%@%' QUALIFY count(*) OVER (PARTITION BY email) <= 20),
    links AS (
        SELECT x.customer_id AS a, y.customer_id AS b FROM personal x JOIN personal y USING (email)
        UNION SELECT x.customer_id, y.customer_id FROM people x JOIN people y USING (name, address)),
    reachable(customer_id, other) AS (
        SELECT customer_id, customer_id FROM people
        UNION SELECT customer_id, b FROM reachable JOIN links ON other = a)
    SELECT customer_id, min(other) AS master_id, count(*) AS cluster_size FROM reachable GROUP BY customer_id"""

BASKET_PRODUCT_PAIRS = f"""WITH {LAYER_CTES}, {_BASKETS_CTE},
    pairs AS (
        SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS pair_count
        FROM baskets x JOIN baskets y ON x.order_id = y.order_id AND x.product_id < y.product_id
        GROUP BY ALL HAVING count(*) >= 3)
    SELECT pairs.*, a.in_baskets AS count_a, b.in_baskets AS count_b, pair_count / count_a AS confidence,
           pair_count * (SELECT n FROM total) / (a.in_baskets * b.in_baskets) AS lift
    FROM pairs JOIN popularity a ON a.product_id = product_a JOIN popularity b ON b.product_id = product_b"""

FREQUENT_PRODUCT_SETS = f"""WITH RECURSIVE {LAYER_CTES}, {_BASKETS_CTE},
    occurrences(order_id, products) AS (
        SELECT DISTINCT order_id, []::VARCHAR[] FROM baskets
        UNION ALL
        SELECT order_id, list_append(products, product_id) AS grown
        FROM occurrences JOIN baskets USING (order_id) WHERE len(products) = 0 OR product_id > products[-1]
        QUALIFY 1000 * count(*) OVER (PARTITION BY grown) >= (SELECT greatest(n, 5000) FROM total))
    SELECT array_to_string(products, ',') AS product_set, len(products)::INT AS set_size, count(*) AS basket_count,
           count(*) / (SELECT n FROM total) AS support
    FROM occurrences WHERE len(products) > 0 GROUP BY products"""

INVENTORY_RUNNING_BALANCE = f"WITH {LAYER_CTES}, {_LEDGER_CTE} SELECT * FROM ledger"

INVENTORY_WEEKLY_POSITION = f"""WITH {LAYER_CTES},
    moves AS (
        SELECT product_id, date_trunc('week', "timestamp")::DATE AS moved_in, change::BIGINT AS change
        FROM inventory_cleaned WHERE product_id IS NOT NULL AND "timestamp"::DATE <= DATE '2025-06-11'),
    weeks AS (
        SELECT product_id, unnest(generate_series(min(moved_in), DATE '2025-06-11', INTERVAL 7 DAY))::DATE AS week_start
        FROM moves GROUP BY product_id)
    SELECT product_id, week_start, sum(if(moved_in < week_start, change, 0))::BIGINT AS opening_stock,
           sum(if(moved_in = week_start AND change > 0, change, 0))::BIGINT AS units_in,
           sum(if(moved_in = week_start AND change < 0, -change, 0))::BIGINT AS units_out,
           sum(if(moved_in <= week_start, change, 0))::BIGINT AS closing_stock
    FROM weeks JOIN moves USING (product_id) GROUP BY product_id, week_start"""

STOCKOUT_PERIODS = f"""WITH {LAYER_CTES}, {_LEDGER_CTE},
    moments AS (
        SELECT *, min(if(balance > 0, "timestamp", NULL)) OVER (PARTITION BY product_id ORDER BY "timestamp" DESC)
            AS ended_at FROM ledger)
    SELECT product_id, min("timestamp") AS started_at, ended_at, min(balance) AS lowest_balance,
           date_sub('second', min("timestamp"), ended_at) AS duration_seconds
    FROM moments WHERE balance <= 0 GROUP BY product_id, ended_at"""

STOCK_COVER = f"""WITH {LAYER_CTES},
    demand AS (
        SELECT product_id, sum(quantity)::BIGINT AS sold FROM sales
        WHERE order_date BETWEEN DATE '2025-05-13' AND DATE '2025-06-11' GROUP BY product_id)
    SELECT product_id, category, coalesce(i.stock_quantity, 0) AS stock_quantity, coalesce(sold, 0) AS units_30d,
           (greatest(i.stock_quantity, 0) * price::DECIMAL(18, 2))::DOUBLE AS stock_value,
           greatest(i.stock_quantity, 0) * 30 / sold AS days_of_cover
    FROM dim_products LEFT JOIN current_inventory i USING (product_id) LEFT JOIN demand USING (product_id)"""

FACT_SALES_NET = """
    SELECT order_id, customer_id, product_id, order_date::DATE AS order_date, quantity, unit_price,
           quantity * unit_price AS total_price, status
    FROM (SELECT DISTINCT ON (order_id) * FROM shop_orders ORDER BY ingest_date DESC, line_no)
    JOIN (SELECT DISTINCT ON (ingest_date, line_no) * FROM shop_order_items) USING (order_id)
    WHERE status IN ('completed', 'processing') AND quantity > 0 AND unit_price > 0"""

FACT_SALES_AS_LISTED = f"""WITH {LAYER_CTES},
    listings AS (SELECT DISTINCT ON (ingest_date, product_id) * FROM shop_products ORDER BY line_no),
    versions AS (
        SELECT product_id AS listed_id, this.ingest_date::DATE AS listed_on,
               arg_max(past.category, past.ingest_date) FILTER (past.category <> '') AS category,
               arg_max(past.price, past.ingest_date) FILTER (past.price > 0) AS list_price
        FROM listings this JOIN listings past USING (product_id)
        WHERE past.ingest_date <= this.ingest_date GROUP BY ALL),
    matched AS (
        SELECT *, CASE WHEN product_id IS NULL THEN 'no_product_id' WHEN order_date IS NULL THEN 'no_order_date'
                       WHEN product_id NOT IN (SELECT listed_id FROM versions) THEN 'never_listed'
                       WHEN listed_on IS NULL THEN 'not_yet_listed' END AS no_version
        FROM sales ASOF LEFT JOIN versions ON product_id = listed_id AND order_date >= listed_on)
    SELECT {SALE_COLUMNS}, category, list_price, listed_on,
           if(category IS NULL, coalesce(no_version, 'listed_without_category'), NULL) AS no_category_reason,
           if(list_price IS NULL, coalesce(no_version, 'listed_without_price'), NULL) AS no_price_reason
    FROM matched"""

STOCK_SALES_RECONCILIATION = f"""WITH
    movements AS (
        SELECT DISTINCT ON (update_id) * FROM shop_inventory_updates
        WHERE change <> 0 AND "timestamp"::DATE <= ingest_date::DATE ORDER BY ingest_date, line_no),
    events(product_id, day, sold, booked) AS (
        SELECT product_id, order_date, quantity, 0 FROM ({FACT_SALES_NET})
        UNION ALL SELECT product_id, "timestamp"::DATE, 0, -change::BIGINT FROM movements WHERE change < 0),
    weeks AS (
        SELECT product_id, date_trunc('week', day)::DATE AS week_start, sum(sold)::BIGINT AS units_sold,
               sum(booked)::BIGINT AS units_out, units_out - units_sold AS gap
        FROM events WHERE product_id IS NOT NULL AND day <= DATE '2025-06-11' GROUP BY 1, 2)
    SELECT *, CASE sign(cumulative_gap) WHEN 0 THEN 'balanced' WHEN -1 THEN 'unbooked_sales'
                   ELSE 'unexplained_outflow' END AS finding
    FROM (SELECT *, (sum(gap) OVER (PARTITION BY product_id ORDER BY week_start))::BIGINT AS cumulative_gap
          FROM weeks)"""

DIM_CUSTOMERS_WITH_INFERRED = f"""WITH {LAYER_CTES}
    SELECT *, false AS is_inferred FROM dim_customers
    UNION ALL BY NAME
    SELECT DISTINCT customer_id, true AS is_inferred
    FROM sales ANTI JOIN dim_customers USING (customer_id) WHERE customer_id IS NOT NULL"""

ORDER_LIFECYCLE = """
    WITH states AS (
        SELECT DISTINCT ON (order_id, ingest_date) order_id, status, ingest_date::DATE AS delivered
        FROM shop_orders ORDER BY line_no),
    steps AS (
        SELECT *, [status] IS DISTINCT FROM lag([status]) OVER (PARTITION BY order_id ORDER BY delivered) AS changed
        FROM states)
    SELECT order_id, min(delivered) AS first_seen_on, min(delivered) FILTER (status = 'completed') AS completed_on,
           min(delivered) FILTER (status = 'processing') AS processing_on,
           min(delivered) FILTER (status = 'canceled') AS canceled_on, last(status ORDER BY delivered) AS status,
           count(*) FILTER (changed) - 1 AS status_changes,
           (DATE '2025-06-11' - max(delivered) FILTER (changed))::INT AS days_in_status
    FROM steps GROUP BY order_id"""
