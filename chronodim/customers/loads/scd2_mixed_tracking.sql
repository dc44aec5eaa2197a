-- The Type 2 table after a load that overwrites email and versions the other attributes.
WITH stored AS (
    SELECT d.* REPLACE (if(s.customer_id IS NULL, d.email, s.email) AS email),
        d.is_current AND s.customer_id IS NOT NULL AND [d.city, d.plan_tier, d.account_status]
            IS DISTINCT FROM [s.city, s.plan_tier, s.account_status] AS closes
    FROM dim_customer_scd2 d LEFT JOIN src_customers s ON s.customer_id = d.customer_id
), opened AS (
    SELECT *, ('0x' || left(md5(customer_id::TEXT), 4))::BIGINT AS lane
    FROM src_customers
    WHERE customer_id NOT IN (SELECT customer_id FROM stored WHERE is_current AND NOT closes)
)
SELECT customer_key, customer_id, email, city, plan_tier, account_status, valid_from,
    if(closes, TIMESTAMP '2024-04-07 12:00:00', valid_to) AS valid_to,
    is_current AND NOT closes AS is_current
FROM stored
UNION ALL
SELECT (SELECT coalesce(max(customer_key), 0) FROM dim_customer_scd2) + 1 + lane
        + 65536 * (row_number() OVER (PARTITION BY lane ORDER BY customer_id) - 1),
    customer_id, email, city, plan_tier, account_status, TIMESTAMP '2024-04-07 12:00:00', NULL, true
FROM opened
