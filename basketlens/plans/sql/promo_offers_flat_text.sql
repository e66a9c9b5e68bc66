-- Promotion records with lists joined by commas and terms as JSON text.
SELECT promo_id, name, type, discount_value, start_date, end_date,
       array_to_string(list_transform(eligible_categories, lambda x: coalesce(x, '')), ',') AS eligible_categories,
       array_to_string(list_transform(eligible_products, lambda x: coalesce(x, '')), ',') AS eligible_products,
       min_purchase_amount,
       array_to_string(list_transform(target_loyalty_tiers, lambda x: coalesce(x, '')), ',') AS target_loyalty_tiers,
       max_uses_per_customer, channel, CAST(to_json(terms) AS VARCHAR) AS terms, published_at
FROM promo_offers
