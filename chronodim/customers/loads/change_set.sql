-- The snapshot's rows that are new or changed against the current versions.
WITH hashed AS (
    SELECT *, md5(concat(email, '|', city, '|', plan_tier, '|', account_status)) AS hashdiff
    FROM src_customers
), stored AS (
    SELECT customer_id, list(DISTINCT hashdiff) AS hashes
    FROM dim_customer_scd2 WHERE is_current GROUP BY customer_id
)
SELECT customer_id, if(hashes IS NULL, 'new', 'changed') AS change_type,
    email, city, plan_tier, account_status, updated_at, hashdiff
FROM hashed LEFT JOIN stored USING (customer_id)
WHERE hashes IS DISTINCT FROM [hashdiff]
