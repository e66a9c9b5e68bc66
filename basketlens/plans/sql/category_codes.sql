-- Alphabetical integer code of each stored category, null as -1.
WITH c AS (SELECT category, CAST(dense_rank() OVER (ORDER BY category COLLATE "C") - 1 AS INTEGER) AS code
           FROM (SELECT DISTINCT category FROM catalogue WHERE category IS NOT NULL))
SELECT k.product_id, k.category, coalesce(c.code, -1) AS category_code
FROM catalogue k LEFT JOIN c ON k.category = c.category
