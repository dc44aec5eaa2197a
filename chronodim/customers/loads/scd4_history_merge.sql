-- Both Type 4 tables after loading the snapshot.
WITH paired AS (
    SELECT d, s, s.customer_id IS NOT NULL AND [d.city, d.plan_tier, d.account_status]
        IS DISTINCT FROM [s.city, s.plan_tier, s.account_status] AS changed
    FROM dim_customer_scd4_current d LEFT JOIN src_customers s ON s.customer_id = d.customer_id
), replaced AS (
    SELECT *, ('0x' || left(md5(customer_id::TEXT), 4))::BIGINT AS lane
    FROM (SELECT d.* FROM paired WHERE changed)
), added AS (
    SELECT *, ('0x' || left(md5(customer_id::TEXT), 4))::BIGINT AS lane
    FROM src_customers ANTI JOIN dim_customer_scd4_current USING (customer_id)
)
SELECT 'current' AS table_name, d.customer_key AS row_key, d.customer_id, d.email,
    if(changed, s.city, d.city) AS city, if(changed, s.plan_tier, d.plan_tier) AS plan_tier,
    if(changed, s.account_status, d.account_status) AS account_status,
    if(changed, TIMESTAMP '2024-04-07 12:00:00', d.dbt_updated_at) AS stamped_at,
    NULL AS changed_by
FROM paired
UNION ALL
SELECT 'current', (SELECT coalesce(max(customer_key), 0) FROM dim_customer_scd4_current) + 1 + lane
        + 65536 * (row_number() OVER (PARTITION BY lane ORDER BY customer_id) - 1),
    customer_id, email, city, plan_tier, account_status, TIMESTAMP '2024-04-07 12:00:00', NULL
FROM added
UNION ALL
SELECT 'history', history_key, customer_id, NULL, city, plan_tier, account_status,
    changed_at, changed_by
FROM dim_customer_scd4_history
UNION ALL
SELECT 'history', (SELECT coalesce(max(history_key), 0) FROM dim_customer_scd4_history) + 1 + lane
        + 65536 * (row_number() OVER (PARTITION BY lane ORDER BY customer_id) - 1),
    customer_id, NULL, city, plan_tier, account_status, TIMESTAMP '2024-04-07 12:00:00', 'pipeline'
FROM replaced
