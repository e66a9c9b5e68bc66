-- Most used channel per customer, alphabetically smallest on ties.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM purchases) WHERE rn = 1), ch AS (SELECT customer_id,
        count(*) FILTER (WHERE lower(trim(channel)) = 'in-store') AS channel_in_store,
        count(*) FILTER (WHERE lower(trim(channel)) = 'online') AS channel_online,
        count(*) FILTER (WHERE lower(trim(channel)) = 'mobile-app') AS channel_mobile_app,
        count(*) FILTER (WHERE lower(trim(channel)) = 'click-and-collect') AS channel_click_and_collect
      FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id),
u AS (SELECT customer_id, 'in-store' AS name, channel_in_store AS n FROM ch
      UNION ALL SELECT customer_id, 'online', channel_online FROM ch
      UNION ALL SELECT customer_id, 'mobile-app', channel_mobile_app FROM ch
      UNION ALL SELECT customer_id, 'click-and-collect', channel_click_and_collect FROM ch),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, name) AS rn FROM u)
SELECT customer_id, CASE WHEN n > 0 THEN name END AS preferred_channel, n AS n_purchases_in_channel
FROM r WHERE rn = 1
