-- Each customer's newest update, hashed and stamped.
WITH newest AS (
    SELECT * FROM src_customer_updates
    WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY updated_at DESC, update_id DESC) = 1
)
SELECT customer_id, update_id, email, city, plan_tier, account_status, updated_at,
    md5(concat(email, '|', city, '|', plan_tier, '|', account_status)) AS hashdiff,
    TIMESTAMP '2024-07-01 12:00:00' AS effective_from
FROM newest
