-- The Type 4 history without rows that repeat the one before within twelve hours.
SELECT * FROM dim_customer_scd4_history
WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at, history_key)
QUALIFY [city, plan_tier, account_status, changed_by]
        IS DISTINCT FROM lag([city, plan_tier, account_status, changed_by]) OVER w
    OR changed_at > lag(changed_at) OVER w + INTERVAL 12 HOUR
