-- Purchases per customer and sales channel.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM purchases) WHERE rn = 1), ch AS (SELECT customer_id,
        count(*) FILTER (WHERE lower(trim(channel)) = 'in-store') AS channel_in_store,
        count(*) FILTER (WHERE lower(trim(channel)) = 'online') AS channel_online,
        count(*) FILTER (WHERE lower(trim(channel)) = 'mobile-app') AS channel_mobile_app,
        count(*) FILTER (WHERE lower(trim(channel)) = 'click-and-collect') AS channel_click_and_collect
      FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT * FROM ch
