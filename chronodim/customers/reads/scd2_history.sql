-- Every version, numbered per customer.
SELECT customer_id, row_number() OVER w AS version_no, customer_key, plan_tier,
    valid_from, valid_to, is_current
FROM dim_customer_scd2 WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from, customer_key)
