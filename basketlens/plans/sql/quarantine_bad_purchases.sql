WITH current_rows AS (
  SELECT * FROM purchases
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
),
judged AS (
  SELECT transaction_id, list_filter([
    CASE WHEN customer_id IS NULL THEN 'missing_customer' END,
    CASE WHEN product_id IS NULL THEN 'missing_product' END,
    CASE WHEN date IS NULL THEN 'missing_date' END,
    CASE WHEN amount IS NULL THEN 'missing_amount' END,
    CASE WHEN customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL) THEN 'unknown_customer' END,
    CASE WHEN product_id NOT IN (SELECT product_id FROM catalogue WHERE product_id IS NOT NULL) THEN 'unknown_product' END,
    CASE WHEN date = DATE '1970-01-01' OR date > CAST(ingested_at AS DATE) THEN 'impossible_date' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM current_rows
)
SELECT * FROM judged WHERE len(reasons) > 0
