-- Latest cleaned version of each customer.
WITH l AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn FROM shoppers) WHERE rn = 1)
SELECT customer_id, first_name, last_name, lower(trim(email)) AS email, age, lower(trim(region)) AS region, city,
       income_bracket,
       CASE WHEN lower(trim(loyalty_tier)) IN ('bronze', 'silver', 'gold', 'platinum') THEN lower(trim(loyalty_tier)) END AS loyalty_tier,
       (CASE WHEN regexp_matches(trim(signup_date), '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(trim(signup_date), '%Y-%m-%d') WHEN regexp_matches(trim(signup_date), '^\d{2}/\d{2}/\d{4}$') THEN try_strptime(trim(signup_date), '%d/%m/%Y') END)::DATE AS signup_date, updated_at
FROM l
