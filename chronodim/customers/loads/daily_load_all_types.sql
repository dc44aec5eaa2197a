-- What loading the snapshot writes to each of the five tables.
WITH hashed AS (
    SELECT *, md5(concat(email, '|', city, '|', plan_tier, '|', account_status)) AS hashdiff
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
), counts AS (
    SELECT 'scd1' AS table_name, count(*) FILTER (d.customer_id IS NULL) AS inserted,
        count(d.customer_id) FILTER ([d.email, d.city, d.plan_tier, d.account_status]
            IS DISTINCT FROM [s.email, s.city, s.plan_tier, s.account_status]) AS updated,
        (SELECT count(*) FROM dim_customer_scd1) AS rows_before
    FROM src_customers s LEFT JOIN dim_customer_scd1 d ON s.customer_id = d.customer_id
    UNION ALL
    SELECT 'scd2', (SELECT count(*) FROM opened), (SELECT count(*) FROM closing), count(*)
    FROM dim_customer_scd2
    UNION ALL
    SELECT 'scd3' AS table_name, count(*) FILTER (d.customer_id IS NULL) AS inserted,
        count(d.customer_id) FILTER ([d.city, d.plan_tier, d.account_status]
            IS DISTINCT FROM [s.city, s.plan_tier, s.account_status]) AS updated,
        (SELECT count(*) FROM dim_customer_scd3) AS rows_before
    FROM src_customers s LEFT JOIN dim_customer_scd3 d ON s.customer_id = d.customer_id
    UNION ALL
    SELECT 'scd4_current' AS table_name, count(*) FILTER (d.customer_id IS NULL) AS inserted,
        count(d.customer_id) FILTER ([d.city, d.plan_tier, d.account_status]
            IS DISTINCT FROM [s.city, s.plan_tier, s.account_status]) AS updated,
        (SELECT count(*) FROM dim_customer_scd4_current) AS rows_before
    FROM src_customers s LEFT JOIN dim_customer_scd4_current d ON s.customer_id = d.customer_id
)
SELECT table_name, inserted, updated, rows_before + inserted AS rows_after FROM counts
UNION ALL
SELECT 'scd4_history', updated, 0, updated + (SELECT count(*) FROM dim_customer_scd4_history)
FROM counts WHERE table_name = 'scd4_current'
