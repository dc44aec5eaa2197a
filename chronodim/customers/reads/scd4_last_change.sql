-- Each customer's last history row up to the audit time.
SELECT customer_id, history_key, city, plan_tier, account_status, changed_at, changed_by
FROM dim_customer_scd4_history WHERE changed_at <= TIMESTAMP '2024-01-01 12:00:00'
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, history_key DESC) = 1
