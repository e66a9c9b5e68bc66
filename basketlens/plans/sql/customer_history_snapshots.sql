-- For every month end, the newest version of each purchase that had arrived by then.
WITH months AS (
  SELECT CAST(last_day(m) AS DATE) AS snapshot_date FROM range(DATE '2023-01-01', DATE '2024-01-01', INTERVAL 1 MONTH) t(m)
),
known AS (
  SELECT m.snapshot_date, p.* FROM months m JOIN purchases p ON CAST(p.ingested_at AS DATE) <= m.snapshot_date
  QUALIFY row_number() OVER (PARTITION BY m.snapshot_date, p.transaction_id ORDER BY p.ingested_at DESC) = 1
)
SELECT customer_id, snapshot_date,
  CAST(snapshot_date - max(date) AS INTEGER) AS recency_days,
  count(*) AS frequency,
  coalesce(sum(amount), 0) AS monetary,
  count(*) FILTER (date > snapshot_date - 90) AS frequency_90d,
  coalesce(sum(amount) FILTER (date > snapshot_date - 90), 0) AS monetary_90d
FROM known
WHERE customer_id IS NOT NULL AND date BETWEEN DATE '2023-01-01' AND snapshot_date
GROUP BY customer_id, snapshot_date
