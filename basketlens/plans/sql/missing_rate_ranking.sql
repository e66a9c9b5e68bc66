-- Columns with missing values ranked by null fraction.
WITH u AS (
SELECT 'purchases' AS "table", name AS "column", (SELECT count(*) FROM purchases) AS n_rows, n_null FROM (UNPIVOT (SELECT sum((COLUMNS(*) IS NULL)::BIGINT) FROM purchases) ON COLUMNS(*) INTO NAME name VALUE n_null)
UNION ALL SELECT 'shoppers' AS "table", name AS "column", (SELECT count(*) FROM shoppers) AS n_rows, n_null FROM (UNPIVOT (SELECT sum((COLUMNS(*) IS NULL)::BIGINT) FROM shoppers) ON COLUMNS(*) INTO NAME name VALUE n_null)
UNION ALL SELECT 'catalogue' AS "table", name AS "column", (SELECT count(*) FROM catalogue) AS n_rows, n_null FROM (UNPIVOT (SELECT sum((COLUMNS(*) IS NULL)::BIGINT) FROM catalogue) ON COLUMNS(*) INTO NAME name VALUE n_null)
UNION ALL SELECT 'promo_offers' AS "table", name AS "column", (SELECT count(*) FROM promo_offers) AS n_rows, n_null FROM (UNPIVOT (SELECT sum((COLUMNS(*) IS NULL)::BIGINT) FROM promo_offers) ON COLUMNS(*) INTO NAME name VALUE n_null)
UNION ALL SELECT 'partner_feed' AS "table", name AS "column", (SELECT count(*) FROM partner_feed) AS n_rows, n_null FROM (UNPIVOT (SELECT sum((COLUMNS(*) IS NULL)::BIGINT) FROM partner_feed) ON COLUMNS(*) INTO NAME name VALUE n_null)),
f AS (SELECT "table", "column", CASE WHEN n_rows = 0 THEN 1.0 ELSE n_null / n_rows END AS null_fraction FROM u)
SELECT "table", "column", null_fraction,
       CAST(row_number() OVER (ORDER BY null_fraction DESC, "table", "column") AS INTEGER) AS rank
FROM f WHERE null_fraction > 0
