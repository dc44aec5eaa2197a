-- Each customer's state at the audit time, from the Type 4 tables.
WITH ended_later AS (
    SELECT * FROM dim_customer_scd4_history WHERE changed_at > TIMESTAMP '2024-01-01 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at, history_key) = 1
)
SELECT customer_id, city, plan_tier, account_status, 'history' AS origin, changed_at AS valid_until
FROM ended_later
UNION ALL
SELECT customer_id, city, plan_tier, account_status, 'current', NULL
FROM dim_customer_scd4_current ANTI JOIN ended_later USING (customer_id)
WHERE dbt_updated_at <= TIMESTAMP '2024-01-01 12:00:00'
