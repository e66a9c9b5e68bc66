WITH current_rows AS (
  SELECT * FROM purchases
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
),
active AS (
  SELECT DISTINCT customer_id, month(date) AS m FROM current_rows
  WHERE customer_id IS NOT NULL AND date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
),
firsts AS (SELECT customer_id, min(m) AS first FROM active GROUP BY customer_id),
sizes AS (SELECT first, count(*) AS cohort_size FROM firsts GROUP BY first),
bought AS (SELECT first, m, count(*) AS n FROM active JOIN firsts USING (customer_id) GROUP BY ALL)
SELECT printf('2023-%02d', s.first) AS cohort_month, CAST(t.m - s.first AS INTEGER) AS months_since, cohort_size,
  coalesce(b.n, 0) AS active, 100 * coalesce(b.n, 0) / cohort_size AS retention_pct
FROM sizes s JOIN range(1, 13) t(m) ON t.m >= s.first LEFT JOIN bought b ON b.first = s.first AND b.m = t.m
