-- Pipeline schema checks: null rates per column and fully repeated rows.
WITH u AS (
SELECT 'customer' AS schema, 'nulls' AS "check", name AS "column", CASE WHEN (SELECT count(*) FROM shoppers) = 0 THEN 1.0 ELSE n / (SELECT count(*) FROM shoppers) END AS value FROM (UNPIVOT (SELECT sum((COLUMNS(*) IS NULL)::BIGINT) FROM shoppers) ON COLUMNS(*) INTO NAME name VALUE n)
UNION ALL SELECT 'transaction' AS schema, 'nulls' AS "check", name AS "column", CASE WHEN (SELECT count(*) FROM purchases) = 0 THEN 1.0 ELSE n / (SELECT count(*) FROM purchases) END AS value FROM (UNPIVOT (SELECT sum((COLUMNS(*) IS NULL)::BIGINT) FROM purchases) ON COLUMNS(*) INTO NAME name VALUE n)
UNION ALL SELECT 'product' AS schema, 'nulls' AS "check", name AS "column", CASE WHEN (SELECT count(*) FROM catalogue) = 0 THEN 1.0 ELSE n / (SELECT count(*) FROM catalogue) END AS value FROM (UNPIVOT (SELECT sum((COLUMNS(*) IS NULL)::BIGINT) FROM catalogue) ON COLUMNS(*) INTO NAME name VALUE n)
UNION ALL SELECT 'customer', 'duplicate_rows', NULL, CAST((SELECT count(*) FROM shoppers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shoppers)) AS DOUBLE)
UNION ALL SELECT 'transaction', 'duplicate_rows', NULL, CAST((SELECT count(*) FROM purchases) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases)) AS DOUBLE)
UNION ALL SELECT 'product', 'duplicate_rows', NULL, CAST((SELECT count(*) FROM catalogue) - (SELECT count(*) FROM (SELECT DISTINCT * FROM catalogue)) AS DOUBLE))
SELECT schema, "check", "column", value,
       CASE WHEN "check" = 'duplicate_rows' THEN CASE WHEN value > 0 THEN 'warning' ELSE 'ok' END
            WHEN value > 0.5 THEN 'error' WHEN value > 0.1 THEN 'warning' ELSE 'ok' END AS level
FROM u
