-- The snapshot after each customer's last deciding record.
SELECT customer_id, email, city, plan_tier, account_status, updated_at, change_id
FROM (
    SELECT *, 'INSERT' AS change_action FROM src_customers
    UNION ALL BY NAME
    SELECT * FROM src_customers_stream
    WHERE change_action = 'INSERT' OR (change_action = 'DELETE' AND NOT is_update)
)
QUALIFY change_action = 'INSERT' AND row_number() OVER (
    PARTITION BY customer_id ORDER BY committed_at DESC NULLS LAST, change_id DESC) = 1
