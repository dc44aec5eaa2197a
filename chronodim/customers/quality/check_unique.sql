-- The customer-and-time keys held by several rows, in three tables.
WITH keyed AS (
    SELECT *, 'dim_customer_scd2' AS table_name, valid_from AS key_time FROM dim_customer_scd2
    UNION ALL BY NAME
    SELECT *, 'dim_customer_scd4_history' AS table_name, changed_at AS key_time
    FROM dim_customer_scd4_history
    UNION ALL BY NAME
    SELECT *, 'src_customer_updates' AS table_name, updated_at AS key_time FROM src_customer_updates
)
SELECT table_name, customer_id, key_time, count(*) AS row_count,
    count(DISTINCT [city, plan_tier, account_status]) AS states
FROM keyed WHERE customer_id IS NOT NULL AND key_time IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
