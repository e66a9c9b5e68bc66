-- Type, never-null flag and primary-key guess per column of purchases as logical table transactions.
WITH n AS (SELECT name, v FROM (UNPIVOT (SELECT sum((COLUMNS(*) IS NULL)::BIGINT) FROM purchases) ON COLUMNS(*) INTO NAME name VALUE v)),
d AS (SELECT column_name, CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
             WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date' ELSE 'timestamp' END AS data_type FROM (DESCRIBE purchases))
SELECT column_name AS "column", data_type, v = 0 AS required, column_name = 'transaction_id' AS primary_key
FROM d JOIN n ON d.column_name = n.name
