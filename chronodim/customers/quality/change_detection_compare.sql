-- The customers on whom the three tests of change disagree.
WITH verdicts AS (
    SELECT customer_id,
        [d.email, d.city, d.plan_tier, d.account_status]
            IS DISTINCT FROM [s.email, s.city, s.plan_tier, s.account_status] AS null_safe_changed,
        (d.email IS NULL OR d.email != s.email
            OR d.city IS NULL OR d.city != s.city
            OR d.plan_tier IS NULL OR d.plan_tier != s.plan_tier
            OR d.account_status IS NULL OR d.account_status != s.account_status) IS TRUE
            AS loose_changed,
        concat(d.email, '|', d.city, '|', d.plan_tier, '|', d.account_status)
            != concat(s.email, '|', s.city, '|', s.plan_tier, '|', s.account_status) AS hash_changed
    FROM dim_customer_scd1 d JOIN src_customers s USING (customer_id)
)
SELECT * FROM verdicts WHERE list_unique([null_safe_changed, loose_changed, hash_changed]) > 1
