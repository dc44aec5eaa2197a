-- The versions valid at the audit time.
SELECT customer_key, customer_id, email, city, plan_tier, account_status, valid_from, valid_to
FROM dim_customer_scd2
WHERE valid_from <= TIMESTAMP '2024-01-01 12:00:00'
    AND TIMESTAMP '2024-01-01 12:00:00' < coalesce(valid_to, 'infinity')
