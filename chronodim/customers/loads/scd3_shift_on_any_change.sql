-- The Type 3 table after the snapshot, the previous plan moving on any change.
WITH source AS (
    SELECT * FROM src_customers
), changed AS (
    SELECT d.customer_key, d.customer_id, d.email, s.city, s.plan_tier,
        d.plan_tier AS prev_plan_tier,
        s.account_status, TIMESTAMP '2024-04-07 12:00:00' AS dbt_updated_at,
        if(d.plan_tier IS DISTINCT FROM s.plan_tier,
            TIMESTAMP '2024-04-07 12:00:00', d.plan_changed_at) AS plan_changed_at
    FROM dim_customer_scd3 d JOIN source s ON s.customer_id = d.customer_id
    WHERE [d.city, d.plan_tier, d.account_status]
        IS DISTINCT FROM [s.city, s.plan_tier, s.account_status]
), added AS (
    SELECT *, ('0x' || left(md5(customer_id::TEXT), 4))::BIGINT AS lane
    FROM source ANTI JOIN dim_customer_scd3 USING (customer_id)
)
SELECT * FROM dim_customer_scd3 ANTI JOIN changed USING (customer_key)
UNION ALL
SELECT * FROM changed
UNION ALL
SELECT (SELECT coalesce(max(customer_key), 0) FROM dim_customer_scd3) + 1 + lane
        + 65536 * (row_number() OVER (PARTITION BY lane ORDER BY customer_id) - 1),
    customer_id, email, city, plan_tier, NULL, account_status,
    TIMESTAMP '2024-04-07 12:00:00', NULL
FROM added
