-- Every snapshot row in each of the four tables that a first load fills.
WITH keyed AS (
    SELECT *, 1 + lane
        + 65536 * (row_number() OVER (PARTITION BY lane ORDER BY customer_id) - 1) AS customer_key
    FROM (SELECT *, ('0x' || left(md5(customer_id::TEXT), 4))::BIGINT AS lane FROM src_customers)
)
SELECT table_name, customer_key, customer_id, email, city, plan_tier, account_status,
    if(table_name = 'scd2',
        md5(concat(email, '|', city, '|', plan_tier, '|', account_status)), NULL) AS hashdiff,
    if(table_name = 'scd2', true, NULL) AS is_current, TIMESTAMP '2024-04-07 12:00:00' AS loaded_at
FROM (SELECT *, unnest(['scd1', 'scd2', 'scd3', 'scd4_current']) AS table_name FROM keyed)
