-- Each version's stored hash, whether it is right, and its collision-safe hash.
SELECT customer_key, customer_id, hashdiff AS old_hashdiff,
    hashdiff = md5(concat(email, '|', city, '|', plan_tier, '|', account_status)) AS old_hash_valid,
    md5(array_to_string([coalesce(strlen(v) || ':' || v, 'N')
        FOR v IN [email, city, plan_tier, account_status]], '|')) AS new_hashdiff
FROM dim_customer_scd2
