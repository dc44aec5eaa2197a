-- The Type 2 table after loading each customer's newest update.
WITH newest AS (
    SELECT * FROM src_customer_updates
    WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY updated_at DESC, update_id DESC) = 1
), hashed AS (
    SELECT *, md5(concat(email, '|', city, '|', plan_tier, '|', account_status)) AS hashdiff,
        ('0x' || left(md5(customer_id::TEXT), 4))::BIGINT AS lane
    FROM newest
), live AS (
    SELECT * FROM dim_customer_scd2 WHERE is_current
), opened AS (
    SELECT * FROM hashed ANTI JOIN live USING (customer_id, hashdiff)
), closing AS (
    SELECT d.* FROM live d
    JOIN hashed s ON s.customer_id = d.customer_id AND s.hashdiff != d.hashdiff
)
SELECT * FROM dim_customer_scd2 ANTI JOIN closing USING (customer_key)
UNION ALL
SELECT * REPLACE (TIMESTAMP '2024-07-01 12:00:00' AS valid_to, false AS is_current) FROM closing
UNION ALL
SELECT (SELECT coalesce(max(customer_key), 0) FROM dim_customer_scd2) + 1 + lane
        + 65536 * (row_number() OVER (PARTITION BY lane ORDER BY customer_id) - 1),
    customer_id, email, city, plan_tier, account_status, hashdiff,
    TIMESTAMP '2024-07-01 12:00:00', NULL, true, TIMESTAMP '2024-07-01 12:00:00'
FROM opened
