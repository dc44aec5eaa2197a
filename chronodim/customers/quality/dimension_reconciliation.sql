-- Where the Type 1, 3 and 4 tables disagree with the latest current Type 2 rows.
WITH latest AS (
    SELECT * FROM dim_customer_scd2 WHERE is_current
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY valid_from DESC, customer_key DESC) = 1
), expected AS (
    SELECT *, unnest(['dim_customer_scd1', 'dim_customer_scd3', 'dim_customer_scd4_current'])
        AS table_name
    FROM latest
), stored AS (
    SELECT *, 'dim_customer_scd1' AS table_name FROM dim_customer_scd1
    UNION ALL BY NAME
    SELECT *, 'dim_customer_scd3' AS table_name FROM dim_customer_scd3
    UNION ALL BY NAME
    SELECT *, 'dim_customer_scd4_current' AS table_name FROM dim_customer_scd4_current
), compared AS (
    SELECT table_name, customer_id,
        CASE WHEN s.customer_key IS NULL THEN 'missing'
            WHEN e.customer_key IS NULL THEN 'not_current' ELSE 'differs' END AS finding,
        if(s.city IS DISTINCT FROM e.city, ['city'], [])
            || if(s.plan_tier IS DISTINCT FROM e.plan_tier, ['plan_tier'], [])
            || if(s.account_status IS DISTINCT FROM e.account_status, ['account_status'], [])
            AS differing
    FROM expected e FULL JOIN stored s USING (table_name, customer_id)
)
SELECT table_name, customer_id, finding, if(finding = 'differs', differing, []) AS differing_columns
FROM compared WHERE finding != 'differs' OR len(differing) > 0
