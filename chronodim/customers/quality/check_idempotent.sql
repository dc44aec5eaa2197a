-- What a second load does. Only the loose test restamps: every matched row left with a null.
WITH hashed AS (
    SELECT *, md5(concat(email, '|', city, '|', plan_tier, '|', account_status)) AS hashdiff
    FROM src_customers
), live AS (
    SELECT * FROM dim_customer_scd2 WHERE is_current
), type1 AS (
    SELECT count(*) AS size, count(s.customer_id) FILTER (
        list_count([s.email, s.city, s.plan_tier, s.account_status]) < 4
        AND (d.email IS NULL OR d.email != s.email
            OR d.city IS NULL OR d.city != s.city
            OR d.plan_tier IS NULL OR d.plan_tier != s.plan_tier
            OR d.account_status IS NULL OR d.account_status != s.account_status)) AS restamped
    FROM dim_customer_scd1 d FULL JOIN src_customers s ON s.customer_id = d.customer_id
), type2 AS (
    SELECT count(*) + (SELECT count(*) FROM dim_customer_scd2) AS size
    FROM hashed ANTI JOIN live USING (customer_id, hashdiff)
)
SELECT 'loose' AS load_rule, size AS rows_after_first, size AS rows_after_second,
    restamped AS rows_changed, restamped = 0 AS idempotent
FROM type1
UNION ALL
SELECT 'null_safe', size, size, 0, true FROM type1
UNION ALL
SELECT 'hashdiff', size, size, 0, true FROM type2
