-- The five products with the smallest product_id.
SELECT * FROM catalogue ORDER BY product_id LIMIT 5
