-- The Type 2 table after loading the snapshot and closing missing customers.
WITH hashed AS (
    SELECT *, md5(concat(email, '|', city, '|', plan_tier, '|', account_status)) AS hashdiff,
        ('0x' || left(md5(customer_id::TEXT), 4))::BIGINT AS lane
    FROM src_customers
), live AS (
    SELECT * FROM dim_customer_scd2 WHERE is_current
), opened AS (
    SELECT * FROM hashed s
    WHERE customer_id NOT IN (SELECT customer_id FROM live)
        OR EXISTS (FROM live d WHERE d.customer_id = s.customer_id AND d.hashdiff != s.hashdiff)
), closing AS (
    SELECT * FROM live
    WHERE customer_id IN (SELECT customer_id FROM opened)
        OR customer_id NOT IN (SELECT customer_id FROM src_customers)
)
SELECT * FROM dim_customer_scd2 ANTI JOIN closing USING (customer_key)
UNION ALL
SELECT * REPLACE (TIMESTAMP '2024-04-07 12:00:00' AS valid_to, false AS is_current) FROM closing
UNION ALL
SELECT (SELECT coalesce(max(customer_key), 0) FROM dim_customer_scd2) + 1 + lane
        + 65536 * (row_number() OVER (PARTITION BY lane ORDER BY customer_id) - 1),
    customer_id, email, city, plan_tier, account_status, hashdiff,
    TIMESTAMP '2024-04-07 12:00:00', NULL, true, TIMESTAMP '2024-04-07 12:00:00'
FROM opened
