-- The Type 2 table with the update log slotted in by event time.
WITH updates AS (
    SELECT * FROM src_customer_updates WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
), touched AS (
    SELECT * FROM dim_customer_scd2 SEMI JOIN updates USING (customer_id)
), points AS (
    SELECT customer_id, updated_at AS valid_from, 2 AS kind, update_id AS id,
        email, city, plan_tier, account_status,
        md5(concat(email, '|', city, '|', plan_tier, '|', account_status)) AS hashdiff
    FROM updates
    UNION ALL BY NAME
    SELECT customer_id, valid_from, 1 AS kind, customer_key AS id,
        email, city, plan_tier, account_status, hashdiff
    FROM touched
    UNION ALL BY NAME
    SELECT customer_id, valid_to AS valid_from, 0 AS kind FROM touched e
    WHERE valid_to IS NOT NULL AND NOT EXISTS (
        FROM touched v WHERE v.customer_id = e.customer_id
            AND v.valid_from <= e.valid_to AND e.valid_to < coalesce(v.valid_to, 'infinity'))
), survivors AS (
    SELECT * FROM points
    QUALIFY row_number() OVER (PARTITION BY customer_id, valid_from ORDER BY kind DESC, id DESC) = 1
), remaining AS (
    SELECT * FROM survivors WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
    QUALIFY (hashdiff = lag(hashdiff) OVER w) IS NOT TRUE
)
SELECT customer_id, email, city, plan_tier, account_status, hashdiff, valid_from,
    lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM remaining WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
QUALIFY kind != 0
UNION ALL
SELECT * EXCLUDE (customer_key, dbt_created_at)
FROM dim_customer_scd2 ANTI JOIN updates USING (customer_id)
