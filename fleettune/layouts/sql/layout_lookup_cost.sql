{{layouts/key_lookup_cost | order_id}}
UNION ALL {{layouts/key_lookup_cost | order_date}}
UNION ALL {{layouts/key_lookup_cost | customer_id}}
