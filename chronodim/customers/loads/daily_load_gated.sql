-- What the gated load does to each customer in each table.
WITH failures AS (
    SELECT * FROM (
        SELECT customer_id, unnest([
            if(email IS NULL, 'not_null:email', NULL),
            if(updated_at IS NULL, 'not_null:updated_at', NULL),
            if(length(email) > 200, 'too_long:email', NULL),
            if(length(city) > 100, 'too_long:city', NULL),
            if(length(plan_tier) > 50, 'too_long:plan_tier', NULL),
            if(length(account_status) > 20, 'too_long:account_status', NULL)
        ]) AS outcome
        FROM src_customers
    ) WHERE outcome IS NOT NULL
), passing AS (
    SELECT *, md5(concat(email, '|', city, '|', plan_tier, '|', account_status)) AS hashdiff
    FROM src_customers ANTI JOIN failures USING (customer_id)
), stored AS (
    SELECT 'scd1' AS table_name, * FROM dim_customer_scd1
    UNION ALL BY NAME SELECT 'scd3' AS table_name, * FROM dim_customer_scd3
    UNION ALL BY NAME SELECT 'scd4_current' AS table_name, * FROM dim_customer_scd4_current
), overwritten AS (
    SELECT table_name, customer_id, if(d.customer_key IS NULL, 'inserted', 'updated') AS outcome
    FROM (SELECT *, unnest(['scd1', 'scd3', 'scd4_current']) AS table_name FROM passing) s
    LEFT JOIN stored d USING (table_name, customer_id)
    WHERE d.customer_key IS NULL OR table_name = 'scd1' AND d.email IS DISTINCT FROM s.email
        OR [d.city, d.plan_tier, d.account_status]
            IS DISTINCT FROM [s.city, s.plan_tier, s.account_status]
), open_rows AS (
    SELECT customer_id, hashdiff FROM dim_customer_scd2 WHERE is_current
)
SELECT 'quarantine' AS table_name, customer_id, outcome FROM failures
UNION ALL SELECT * FROM overwritten
UNION ALL
SELECT 'scd4_history', customer_id, 'inserted'
FROM overwritten WHERE table_name = 'scd4_current' AND outcome = 'updated'
UNION ALL
SELECT DISTINCT 'scd2', customer_id, 'inserted'
FROM passing s LEFT JOIN open_rows d USING (customer_id) WHERE d.hashdiff IS DISTINCT FROM s.hashdiff
UNION ALL
SELECT DISTINCT 'scd2', customer_id, 'closed'
FROM open_rows ANTI JOIN failures USING (customer_id) ANTI JOIN passing USING (customer_id, hashdiff)
