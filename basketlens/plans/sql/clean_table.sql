-- Shoppers without repeated or empty rows, nulls filled with the median or the most frequent value.
WITH d AS (SELECT DISTINCT * FROM shoppers),
e AS (SELECT * FROM d WHERE NOT (customer_id IS NULL AND first_name IS NULL AND last_name IS NULL AND email IS NULL AND age IS NULL AND region IS NULL AND city IS NULL AND income_bracket IS NULL AND loyalty_tier IS NULL AND signup_date IS NULL AND updated_at IS NULL)),
md_customer_id AS (SELECT coalesce((SELECT v FROM (SELECT customer_id AS v, count(*) AS n FROM e WHERE customer_id IS NOT NULL GROUP BY customer_id) ORDER BY n DESC, v LIMIT 1), 'unknown') AS v),
md_first_name AS (SELECT coalesce((SELECT v FROM (SELECT first_name AS v, count(*) AS n FROM e WHERE first_name IS NOT NULL GROUP BY first_name) ORDER BY n DESC, v LIMIT 1), 'unknown') AS v),
md_last_name AS (SELECT coalesce((SELECT v FROM (SELECT last_name AS v, count(*) AS n FROM e WHERE last_name IS NOT NULL GROUP BY last_name) ORDER BY n DESC, v LIMIT 1), 'unknown') AS v),
md_email AS (SELECT coalesce((SELECT v FROM (SELECT email AS v, count(*) AS n FROM e WHERE email IS NOT NULL GROUP BY email) ORDER BY n DESC, v LIMIT 1), 'unknown') AS v),
md_region AS (SELECT coalesce((SELECT v FROM (SELECT region AS v, count(*) AS n FROM e WHERE region IS NOT NULL GROUP BY region) ORDER BY n DESC, v LIMIT 1), 'unknown') AS v),
md_city AS (SELECT coalesce((SELECT v FROM (SELECT city AS v, count(*) AS n FROM e WHERE city IS NOT NULL GROUP BY city) ORDER BY n DESC, v LIMIT 1), 'unknown') AS v),
md_income_bracket AS (SELECT coalesce((SELECT v FROM (SELECT income_bracket AS v, count(*) AS n FROM e WHERE income_bracket IS NOT NULL GROUP BY income_bracket) ORDER BY n DESC, v LIMIT 1), 'unknown') AS v),
md_loyalty_tier AS (SELECT coalesce((SELECT v FROM (SELECT loyalty_tier AS v, count(*) AS n FROM e WHERE loyalty_tier IS NOT NULL GROUP BY loyalty_tier) ORDER BY n DESC, v LIMIT 1), 'unknown') AS v),
md_signup_date AS (SELECT coalesce((SELECT v FROM (SELECT signup_date AS v, count(*) AS n FROM e WHERE signup_date IS NOT NULL GROUP BY signup_date) ORDER BY n DESC, v LIMIT 1), 'unknown') AS v)
SELECT coalesce(customer_id, (SELECT v FROM md_customer_id)) AS customer_id, coalesce(first_name, (SELECT v FROM md_first_name)) AS first_name, coalesce(last_name, (SELECT v FROM md_last_name)) AS last_name, coalesce(email, (SELECT v FROM md_email)) AS email, coalesce(CAST(age AS DOUBLE), (SELECT median(CAST(age AS DOUBLE)) FROM e)) AS age, coalesce(region, (SELECT v FROM md_region)) AS region, coalesce(city, (SELECT v FROM md_city)) AS city, coalesce(income_bracket, (SELECT v FROM md_income_bracket)) AS income_bracket, coalesce(loyalty_tier, (SELECT v FROM md_loyalty_tier)) AS loyalty_tier, coalesce(signup_date, (SELECT v FROM md_signup_date)) AS signup_date, updated_at FROM e
