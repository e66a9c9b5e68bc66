-- Share of spend per customer and category.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM purchases) WHERE rn = 1), j AS (SELECT c.customer_id, c.amount, lower(trim(k.category)) AS category FROM cur c
      LEFT JOIN catalogue k ON c.product_id = k.product_id WHERE c.customer_id IS NOT NULL),
s AS (SELECT customer_id,
        coalesce(sum(amount) FILTER (WHERE category = 'beverages'), 0) AS spend_beverages,
        coalesce(sum(amount) FILTER (WHERE category = 'snacks'), 0) AS spend_snacks,
        coalesce(sum(amount) FILTER (WHERE category = 'dairy'), 0) AS spend_dairy,
        coalesce(sum(amount) FILTER (WHERE category = 'produce'), 0) AS spend_produce,
        coalesce(sum(amount) FILTER (WHERE category = 'household'), 0) AS spend_household
      FROM j GROUP BY customer_id),
t AS (SELECT *, spend_beverages + spend_snacks + spend_dairy + spend_produce + spend_household AS total FROM s)
SELECT customer_id, spend_beverages / (total + 1e-9) AS spend_pct_beverages,
       spend_snacks / (total + 1e-9) AS spend_pct_snacks, spend_dairy / (total + 1e-9) AS spend_pct_dairy,
       spend_produce / (total + 1e-9) AS spend_pct_produce, spend_household / (total + 1e-9) AS spend_pct_household
FROM t
