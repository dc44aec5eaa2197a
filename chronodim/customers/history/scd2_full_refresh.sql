-- Every snapshot row as one open version.
SELECT customer_id, email, city, plan_tier, account_status,
    md5(concat(email, '|', city, '|', plan_tier, '|', account_status)) AS hashdiff,
    updated_at AS valid_from, NULL::TIMESTAMP AS valid_to, true AS is_current
FROM src_customers
