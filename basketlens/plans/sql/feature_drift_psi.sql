-- Population stability index of the measures between the two halves of 2023.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM purchases) WHERE rn = 1),
r AS (SELECT CASE WHEN date BETWEEN DATE '2023-01-01' AND DATE '2023-06-30' THEN 'a'
                  WHEN date BETWEEN DATE '2023-07-01' AND DATE '2023-12-31' THEN 'b' END AS p, * FROM cur),
s AS (SELECT p, 'quantity' AS feature, quantity::DOUBLE AS x FROM r UNION ALL
      SELECT p, 'unit_price', unit_price FROM r UNION ALL SELECT p, 'amount', amount FROM r),
f AS (SELECT * FROM s WHERE p IS NOT NULL AND x IS NOT NULL),
b AS (SELECT feature, min(x) AS lo, max(x) AS hi, count(*) FILTER (WHERE p = 'a') AS n_a,
             count(*) FILTER (WHERE p = 'b') AS n_b FROM f GROUP BY feature),
c AS (SELECT f.feature, CASE WHEN hi = lo THEN 0 ELSE least(floor(10 * (x - lo) / (hi - lo)), 9) END::INTEGER AS bin,
             count(*) FILTER (WHERE p = 'a') AS ca, count(*) FILTER (WHERE p = 'b') AS cb
      FROM f JOIN b USING (feature) GROUP BY ALL),
g AS (SELECT feature, n_a, n_b, unnest(range(0, 10))::INTEGER AS bin FROM b),
e AS (SELECT g.feature, n_a, n_b, greatest(coalesce(ca, 0) / n_a, 0.000001) AS pa,
             greatest(coalesce(cb, 0) / n_b, 0.000001) AS pb
      FROM g LEFT JOIN c ON g.feature = c.feature AND g.bin = c.bin)
SELECT feature, sum((pb - pa) * ln(pb / pa)) AS psi, sum((pb - pa) * ln(pb / pa)) > 0.10 AS drift,
       any_value(n_a) AS n_a, any_value(n_b) AS n_b
FROM e GROUP BY feature
