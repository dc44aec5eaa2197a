-- Revenue by the plan when charged and the plan today.
WITH booked AS (
    SELECT c.charge_id, c.customer_id, c.charged_at, c.amount,
        d.plan_tier
    FROM usage_charges c
    LEFT JOIN dim_customer_scd2 d ON d.customer_id = c.customer_id
        AND d.valid_from <= c.charged_at AND c.charged_at < coalesce(d.valid_to, 'infinity')
    QUALIFY row_number() OVER (
        PARTITION BY c.charge_id ORDER BY d.valid_from DESC, d.customer_key DESC) = 1
)
SELECT b.plan_tier AS plan_then, d.plan_tier AS plan_now, count(*) AS charges,
    sum(coalesce(amount, 0))::DECIMAL(22, 2) AS revenue
FROM booked b LEFT JOIN dim_customer_scd1 d USING (customer_id) GROUP BY ALL
