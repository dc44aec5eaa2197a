-- Every charge with the newest version that covers it.
SELECT c.charge_id, c.customer_id, c.charged_at, c.amount,
    d.customer_key, d.city, d.plan_tier, d.account_status
FROM usage_charges c
LEFT JOIN dim_customer_scd2 d ON d.customer_id = c.customer_id
    AND d.valid_from <= c.charged_at AND c.charged_at < coalesce(d.valid_to, 'infinity')
QUALIFY row_number() OVER (
    PARTITION BY c.charge_id ORDER BY d.valid_from DESC, d.customer_key DESC) = 1
