-- The Type 3 table with the snapshot's unknown customers added.
WITH added AS (
    SELECT *, ('0x' || left(md5(customer_id::TEXT), 4))::BIGINT AS lane
    FROM src_customers ANTI JOIN dim_customer_scd3 USING (customer_id)
)
SELECT * FROM dim_customer_scd3
UNION ALL
SELECT (SELECT coalesce(max(customer_key), 0) FROM dim_customer_scd3) + 1 + lane
        + 65536 * (row_number() OVER (PARTITION BY lane ORDER BY customer_id) - 1),
    customer_id, email, city, plan_tier, NULL, account_status,
    TIMESTAMP '2024-04-07 12:00:00', NULL
FROM added
