-- Events appended for a staging run: one upload per staged table with its rows, then one run event.
WITH s AS (SELECT 'purchases' AS "table", count(*) AS rows FROM purchases UNION ALL SELECT 'shoppers', count(*) FROM shoppers
UNION ALL SELECT 'catalogue', count(*) FROM catalogue UNION ALL SELECT 'promo_offers', count(*) FROM promo_offers
UNION ALL SELECT 'partner_feed', count(*) FROM partner_feed UNION ALL SELECT 'feed_files', count(*) FROM feed_files
UNION ALL SELECT 'team_messages', count(*) FROM team_messages UNION ALL SELECT 'work_reviews', count(*) FROM work_reviews
UNION ALL SELECT 'release_log', count(*) FROM release_log UNION ALL SELECT 'audit_lines', count(*) FROM audit_lines
UNION ALL SELECT 'team_tickets', count(*) FROM team_tickets)
SELECT 'DATA_UPLOAD' AS event, "table", rows FROM s UNION ALL SELECT 'PIPELINE_RUN', NULL, NULL
