-- The current rows after loading the snapshot, and the rows that the load closed.
WITH hashed AS (
    SELECT *, md5(concat(email, '|', city, '|', plan_tier, '|', account_status)) AS hashdiff,
        ('0x' || left(md5(customer_id::TEXT), 4))::BIGINT AS lane
    FROM src_customers
), live AS (
    SELECT * FROM dim_customer_scd2 WHERE is_current
), opened AS (
    SELECT * FROM hashed ANTI JOIN live USING (customer_id, hashdiff)
), closing AS (
    SELECT d.* FROM live d
    JOIN hashed s ON s.customer_id = d.customer_id AND s.hashdiff != d.hashdiff
)
SELECT 'current' AS destination, * FROM live ANTI JOIN closing USING (customer_key)
UNION ALL
SELECT 'closed', * REPLACE (TIMESTAMP '2024-04-07 12:00:00' AS valid_to, false AS is_current)
FROM closing
UNION ALL
SELECT 'current', (SELECT coalesce(max(customer_key), 0) FROM dim_customer_scd2) + 1 + lane
        + 65536 * (row_number() OVER (PARTITION BY lane ORDER BY customer_id) - 1),
    customer_id, email, city, plan_tier, account_status, hashdiff,
    TIMESTAMP '2024-04-07 12:00:00', NULL, true, TIMESTAMP '2024-04-07 12:00:00'
FROM opened
