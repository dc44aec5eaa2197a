-- The rows written by upserting the customers saved since the last load.
WITH delta AS (
    SELECT *, ('0x' || left(md5(customer_id::TEXT), 4))::BIGINT AS lane
    FROM src_customers
    WHERE updated_at > (SELECT coalesce(max(dbt_updated_at), '-infinity') FROM dim_customer_scd1)
)
SELECT 'update' AS operation, d.customer_key, s.customer_id,
    s.email, s.city, s.plan_tier, s.account_status,
    TIMESTAMP '2024-04-07 12:00:00' AS dbt_updated_at
FROM dim_customer_scd1 d JOIN delta s ON s.customer_id = d.customer_id
WHERE [d.email, d.city, d.plan_tier, d.account_status]
    IS DISTINCT FROM [s.email, s.city, s.plan_tier, s.account_status]
UNION ALL
SELECT 'insert', (SELECT coalesce(max(customer_key), 0) FROM dim_customer_scd1) + 1 + lane
        + 65536 * (row_number() OVER (PARTITION BY lane ORDER BY customer_id) - 1),
    customer_id, email, city, plan_tier, account_status, TIMESTAMP '2024-04-07 12:00:00'
FROM delta ANTI JOIN dim_customer_scd1 USING (customer_id)
