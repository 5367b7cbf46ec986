"""Independent DuckDB reference queries for the sales reports."""

from tillflow.dashboard.sql import REVENUE, TOTAL_QUANTITY
from tillflow.feeds.sql import AS_OF, DAY, HOUR, MONTH, round_money_sql

SALES_ROLLUP = f"""
    SELECT (3 - grouping(event_month) - grouping(category) - grouping(store_id))::INT AS level,
        event_month, category, store_id, count(*) AS row_count, {TOTAL_QUANTITY}, {REVENUE},
        count(DISTINCT nullif(customer_id, '')) AS customers
    FROM (SELECT *, {MONTH} AS event_month FROM stored_sales)
    GROUP BY ROLLUP (event_month, category, store_id)"""

TRAILING_DAY_BY_STORE = f"""
    SELECT *, (sum(total_quantity) OVER trailing_day)::BIGINT AS quantity_24h,
        sum(revenue) OVER trailing_day AS revenue_24h
    FROM (
        SELECT store_id, hour, {TOTAL_QUANTITY}, {REVENUE}
        FROM (
            SELECT store_id, unnest(generate_series(
                TIMESTAMPTZ '2024-10-31 00:00:00+00', {AS_OF}, INTERVAL 1 HOUR)) AS hour
            FROM (SELECT DISTINCT store_id FROM stored_sales WHERE store_id IS NOT NULL))
        LEFT JOIN (SELECT *, {HOUR} AS hour FROM stored_sales) USING (store_id, hour)
        GROUP BY store_id, hour)
    WINDOW trailing_day AS (PARTITION BY store_id ORDER BY hour ROWS 23 PRECEDING)
    QUALIFY hour >= TIMESTAMPTZ '2024-11-01 00:00:00+00'"""

CATEGORY_GROWTH = f"""
    WITH daily AS (
        SELECT nullif(lower(trim(category, ' ')), '') AS category, {DAY} AS event_date, {REVENUE}
        FROM stored_sales GROUP BY ALL)
    SELECT today.*, coalesce(past.revenue, 0) AS previous_revenue, CASE WHEN past.revenue > 0
        THEN (today.revenue - past.revenue)::DOUBLE / past.revenue::DOUBLE END AS growth
    FROM daily today LEFT JOIN daily past
        ON past.category IS NOT DISTINCT FROM today.category
        AND past.event_date = today.event_date - 7"""

BEST_SELLERS = f"""
    SELECT store_id, event_month,
        row_number() OVER (store_month ORDER BY revenue DESC, product_id)::INT AS rank,
        product_id, total_quantity, revenue,
        revenue::DOUBLE / nullif(sum(revenue) OVER store_month, 0)::DOUBLE AS revenue_share
    FROM (
        SELECT store_id, {MONTH} AS event_month, product_id, {TOTAL_QUANTITY}, {REVENUE}
        FROM stored_sales WHERE store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL)
    WINDOW store_month AS (PARTITION BY store_id, event_month)
    QUALIFY rank <= 5"""

_PRODUCTS = f"""
    SELECT product_id, {TOTAL_QUANTITY}, {REVENUE}
    FROM stored_sales WHERE product_id IS NOT NULL GROUP BY product_id"""

PRODUCT_MARGINS = f"""
    SELECT product_id, product_name IS NOT NULL AS listed, category, total_quantity, revenue,
        (total_quantity * {round_money_sql("base_cost")})::DECIMAL(38, 2) AS cost, revenue - cost AS margin
    FROM ({_PRODUCTS}) LEFT JOIN product_catalog USING (product_id)"""

ABC_CLASSES = f"""
    SELECT product_id, revenue, row_number() OVER best_first AS rank,
        sum(revenue) OVER best_first AS cumulative_revenue,
        CASE WHEN (cumulative_revenue - revenue) * 100 < sum(revenue) OVER () * 80 THEN 'A'
            WHEN (cumulative_revenue - revenue) * 100 < sum(revenue) OVER () * 95 THEN 'B'
            ELSE 'C' END AS abc_class
    FROM ({_PRODUCTS}) WHERE revenue > 0
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)"""

PRICE_PERIODS = f"""
    WITH daily AS (
        SELECT product_id, {DAY} AS day, price FROM stored_sales WHERE product_id IS NOT NULL
        GROUP BY product_id, day, price
        QUALIFY row_number() OVER (PARTITION BY product_id, day ORDER BY count(*) DESC, price) = 1),
    runs AS (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY day)
            - row_number() OVER (PARTITION BY product_id, price ORDER BY day) AS run
        FROM daily)
    SELECT product_id, min(day) AS valid_from,
        lead(min(day)) OVER (PARTITION BY product_id ORDER BY min(day)) AS valid_to,
        price, count(*) AS sale_days
    FROM runs GROUP BY product_id, price, run"""

WEEKLY_COHORTS = f"""
    WITH known AS (
        SELECT customer_id, date_trunc('week', {DAY})::DATE AS week, total
        FROM stored_sales WHERE customer_id <> ''),
    members AS (
        SELECT customer_id, min(week) AS cohort_week,
            count(*) OVER (PARTITION BY min(week)) AS cohort_size
        FROM known GROUP BY customer_id)
    SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_no, cohort_size,
        count(DISTINCT customer_id) AS active, active / cohort_size AS retention, {REVENUE}
    FROM known JOIN members USING (customer_id) GROUP BY cohort_week, week_no, cohort_size"""

WEEKLY_WORKLOAD = f"""
    SELECT store_id, isodow({DAY})::INT AS weekday,
        hour(timezone('UTC', event_time))::INT AS hour_of_day,
        count(*) AS row_count, max(in_hour) AS peak_rows,
        count(DISTINCT ({DAY}, cashier_id)) FILTER (cashier_id IS NOT NULL) AS cashier_hours,
        row_count / nullif(cashier_hours, 0) AS rows_per_cashier_hour
    FROM (
        SELECT *, count(*) OVER (PARTITION BY store_id, {HOUR}) AS in_hour
        FROM stored_sales WHERE store_id IS NOT NULL)
    GROUP BY store_id, weekday, hour_of_day"""

HIGH_DISCOUNT_CASHIERS = """
    WITH used AS (
        SELECT store_id, cashier_id, discount FROM stored_sales
        WHERE store_id IS NOT NULL AND cashier_id IS NOT NULL AND discount IS NOT NULL),
    stores AS (
        SELECT store_id, avg(discount)::DOUBLE AS store_mean, stddev_pop(discount) AS deviation
        FROM used GROUP BY store_id HAVING count(DISTINCT discount) > 1)
    SELECT store_id, cashier_id, count(*) AS row_count, avg(discount)::DOUBLE AS mean_discount,
        store_mean, (mean_discount - store_mean) * sqrt(row_count) / deviation AS z_score
    FROM used JOIN stores USING (store_id)
    GROUP BY store_id, cashier_id, store_mean, deviation HAVING z_score > 3"""

QUANTITY_BY_DISCOUNT = """
    SELECT listed.category, count(*) AS row_count,
        if(count(DISTINCT discount) > 1, regr_slope(quantity, discount), NULL) AS slope,
        if(count(DISTINCT discount) > 1, regr_intercept(quantity, discount), NULL) AS intercept
    FROM stored_sales JOIN product_catalog listed USING (product_id)
    WHERE quantity IS NOT NULL AND discount IS NOT NULL AND listed.category IS NOT NULL
    GROUP BY listed.category"""
