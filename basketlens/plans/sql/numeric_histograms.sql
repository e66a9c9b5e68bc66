-- Thirty equal-width bins per measure of the current purchases.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM purchases) WHERE rn = 1),
s AS (SELECT 'quantity' AS "column", quantity::DOUBLE AS x FROM cur UNION ALL
      SELECT 'unit_price', unit_price FROM cur UNION ALL SELECT 'amount', amount FROM cur),
b AS (SELECT "column", min(x) AS lo, max(x) AS hi FROM s WHERE x IS NOT NULL GROUP BY 1),
c AS (SELECT s."column", CASE WHEN hi = lo THEN 0 ELSE least(floor((x - lo) / ((hi - lo) / 30)), 29) END::INTEGER AS bin,
             count(*) AS n
      FROM s JOIN b USING ("column") WHERE x IS NOT NULL GROUP BY 1, 2),
g AS (SELECT "column", lo, hi, unnest(range(0, 30))::INTEGER AS bin FROM b)
SELECT g."column", g.bin, lo + g.bin * ((hi - lo) / 30) AS lower, lo + (g.bin + 1) * ((hi - lo) / 30) AS upper,
       coalesce(c.n, 0) AS count
FROM g LEFT JOIN c ON g."column" = c."column" AND g.bin = c.bin
