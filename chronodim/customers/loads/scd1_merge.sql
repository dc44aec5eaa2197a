-- The Type 1 table after merging the snapshot.
WITH source AS (
    SELECT * FROM src_customers
), changed AS (
    SELECT d.customer_key, s.*
    FROM dim_customer_scd1 d JOIN source s ON s.customer_id = d.customer_id
    WHERE [d.email, d.city, d.plan_tier, d.account_status]
        IS DISTINCT FROM [s.email, s.city, s.plan_tier, s.account_status]
), added AS (
    SELECT *, ('0x' || left(md5(customer_id::TEXT), 4))::BIGINT AS lane
    FROM source ANTI JOIN dim_customer_scd1 USING (customer_id)
)
SELECT * FROM dim_customer_scd1 ANTI JOIN changed USING (customer_key)
UNION ALL
SELECT customer_key, customer_id, email, city, plan_tier, account_status,
    TIMESTAMP '2024-04-07 12:00:00'
FROM changed
UNION ALL
SELECT (SELECT coalesce(max(customer_key), 0) FROM dim_customer_scd1) + 1 + lane
        + 65536 * (row_number() OVER (PARTITION BY lane ORDER BY customer_id) - 1),
    customer_id, email, city, plan_tier, account_status, TIMESTAMP '2024-04-07 12:00:00'
FROM added
