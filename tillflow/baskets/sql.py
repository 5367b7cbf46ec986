"""Independent DuckDB SQL reference implementations of the basket analyses."""

from tillflow.feeds.sql import DAY

_ITEMS_CTE = f"""items AS MATERIALIZED (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, store_id, {DAY}) AS basket, product_id
    FROM stored_sales
    WHERE customer_id <> '' AND store_id IS NOT NULL AND product_id IS NOT NULL)"""

PAIRS_WITH_LIFT = f"""
    WITH {_ITEMS_CTE},
    counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM items)
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
        a.baskets AS baskets_a, b.baskets AS baskets_b,
        together * (SELECT count(DISTINCT basket) FROM items) / (baskets_a * baskets_b) AS lift
    FROM counted a JOIN counted b ON a.basket = b.basket AND a.product_id < b.product_id
    GROUP BY product_a, product_b, baskets_a, baskets_b HAVING together >= 3"""

FREQUENT_BUNDLES = f"""
    WITH RECURSIVE {_ITEMS_CTE},
    grown AS (
        SELECT basket, [product_id] AS members FROM items
        UNION ALL
        SELECT basket, list_append(members, product_id) FROM grown JOIN items USING (basket)
        WHERE product_id > members[-1]
        QUALIFY count(*) OVER (PARTITION BY members, product_id) >= 5)
    SELECT array_to_string(members, ',') AS products, len(members)::INT AS set_size,
        count(*) AS baskets
    FROM grown WHERE len(members) >= 3 GROUP BY members"""

LINKED_GROUPS = f"""
    WITH RECURSIVE linked AS MATERIALIZED (
        SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS other
        FROM ({PAIRS_WITH_LIFT}) WHERE together * 40 >= baskets_a + baskets_b - together),
    reach AS (
        SELECT product_id, product_id AS reached FROM linked
        UNION
        SELECT other, reached FROM reach JOIN linked USING (product_id) WHERE reached < other)
    SELECT product_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, links
    FROM (SELECT product_id, min(reached) AS group_id FROM reach GROUP BY product_id)
    JOIN (SELECT product_id, count(*) AS links FROM linked GROUP BY ALL) USING (product_id)"""
