-- Signup dates parsed from yyyy-MM-dd or dd/MM/yyyy text.
SELECT customer_id, updated_at, signup_date AS signup_text, (CASE WHEN regexp_matches(trim(signup_date), '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(trim(signup_date), '%Y-%m-%d') WHEN regexp_matches(trim(signup_date), '^\d{2}/\d{2}/\d{4}$') THEN try_strptime(trim(signup_date), '%d/%m/%Y') END)::DATE AS signup_date FROM shoppers
