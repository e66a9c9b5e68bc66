-- Purchase rows whose customer or product id has no master row.
SELECT 'purchases.customer_id' AS child_column, 'shoppers.customer_id' AS parent_column,
       count(*) AS checked,
       count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL)) AS orphans,
       CASE WHEN count(*) = 0 THEN NULL ELSE orphans / count(*) END AS orphan_fraction
FROM purchases WHERE customer_id IS NOT NULL
UNION ALL
SELECT 'purchases.product_id', 'catalogue.product_id', count(*),
       count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM catalogue WHERE product_id IS NOT NULL)),
       CASE WHEN count(*) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM catalogue WHERE product_id IS NOT NULL)) / count(*) END
FROM purchases WHERE product_id IS NOT NULL
