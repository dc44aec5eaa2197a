-- Each customer's newest row among the snapshot and all updates.
SELECT customer_id, email, city, plan_tier, account_status, updated_at, update_id
FROM (FROM src_customers UNION ALL BY NAME FROM src_customer_updates)
WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY updated_at DESC, update_id DESC NULLS LAST) = 1
