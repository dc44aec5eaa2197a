-- The new versions, and the versions they close, of a forward-only load by event time.
WITH incoming AS (
    SELECT customer_id, email, city, plan_tier, account_status,
        md5(concat(email, '|', city, '|', plan_tier, '|', account_status)) AS hashdiff,
        updated_at AS valid_from, NULL::TIMESTAMP AS valid_to, true AS is_current
    FROM src_customers
), latest AS (
    SELECT * FROM dim_customer_scd2 WHERE is_current
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY valid_from DESC, customer_key DESC) = 1
)
SELECT s.* FROM incoming s LEFT JOIN latest d ON d.customer_id = s.customer_id
WHERE d.customer_id IS NULL OR (d.hashdiff != s.hashdiff AND d.valid_from <= s.valid_from)
UNION ALL
SELECT d.customer_id, d.email, d.city, d.plan_tier, d.account_status, d.hashdiff,
    d.valid_from, s.valid_from, false
FROM incoming s JOIN latest d ON d.customer_id = s.customer_id
WHERE d.hashdiff != s.hashdiff AND d.valid_from < s.valid_from
