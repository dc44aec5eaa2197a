-- The charges whose last update within their version names another plan.
WITH booked AS (
    SELECT c.charge_id, c.customer_id, c.charged_at, c.amount,
        d.customer_key, d.plan_tier, d.valid_from
    FROM usage_charges c
    LEFT JOIN dim_customer_scd2 d ON d.customer_id = c.customer_id
        AND d.valid_from <= c.charged_at AND c.charged_at < coalesce(d.valid_to, 'infinity')
    QUALIFY row_number() OVER (
        PARTITION BY c.charge_id ORDER BY d.valid_from DESC, d.customer_key DESC) = 1
)
SELECT charge_id, b.customer_id, charged_at, amount, customer_key, b.plan_tier AS booked_plan,
    update_id, u.plan_tier AS restated_plan
FROM booked b JOIN src_customer_updates u
    ON u.customer_id = b.customer_id AND updated_at BETWEEN valid_from AND charged_at
QUALIFY row_number() OVER (PARTITION BY charge_id ORDER BY updated_at DESC, update_id DESC) = 1
    AND b.plan_tier IS DISTINCT FROM u.plan_tier
