-- Partner-feed column names normalised to snake case, with collisions flagged.
WITH d AS (SELECT row_number() OVER () AS position, column_name AS original,
                  trim(regexp_replace(lower(column_name), '[^a-z0-9]+', '_', 'g'), '_') AS normalised
           FROM (DESCRIBE partner_feed))
SELECT CAST(position AS INTEGER) AS position, original, normalised,
       count(*) OVER (PARTITION BY normalised) > 1 AS collides FROM d
