"""DuckDB queries for the holdout data and simple baselines used to evaluate the models in tests."""

from tillhouse.plans.sql import LAYER_CTES

PURCHASES_BY_PERIOD = f"""WITH {LAYER_CTES}
    SELECT DISTINCT customer_id, product_id, order_date <= DATE '2025-04-30' AS in_training
    FROM sales WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL"""

DEMAND_AND_FOUR_WEEK_MEAN = f"""WITH {LAYER_CTES},
    sold AS (SELECT category, order_date, quantity FROM sales JOIN dim_products USING (product_id)),
    ahead AS (
        SELECT category, sum(if(order_date >= DATE '2025-04-17', quantity, 0)) / 28 AS four_week_mean,
               unnest(generate_series(DATE '2025-05-15', DATE '2025-05-28', INTERVAL 1 DAY))::DATE AS forecast_date
        FROM sold WHERE order_date <= DATE '2025-05-14' GROUP BY category)
    SELECT a.category, forecast_date, coalesce(sum(quantity), 0)::BIGINT AS actual_units, four_week_mean
    FROM ahead a LEFT JOIN sold s ON s.category = a.category AND order_date = forecast_date GROUP BY ALL"""

REPEAT_BUYERS = f"""WITH {LAYER_CTES}
    SELECT customer_id, bool_or(order_date BETWEEN DATE '2025-05-13' AND DATE '2025-06-11') AS bought_again
    FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING min(order_date) <= DATE '2025-05-12'"""

KNOWN_CATEGORIES = """
    SELECT product_id,
           if(category IN ('Electronics', 'Books', 'Clothing', 'Home', 'Beauty'), category, NULL) AS known_category,
           CASE WHEN known_category IS NULL THEN 'unlabelled' WHEN regexp_matches(product_id, '^[012]') THEN 'holdout'
                ELSE 'train' END AS split
    FROM (SELECT DISTINCT ON (product_id) * FROM shop_products ORDER BY ingest_date DESC, line_no)"""
