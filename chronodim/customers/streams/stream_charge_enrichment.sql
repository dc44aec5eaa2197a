-- Daily revenue by the plan and status held when charged.
WITH booked AS (
    SELECT c.charge_id, c.customer_id, c.charged_at, c.amount,
        d.customer_key, d.plan_tier, d.account_status
    FROM usage_charges c
    LEFT JOIN dim_customer_scd2 d ON d.customer_id = c.customer_id
        AND d.valid_from <= c.charged_at AND c.charged_at < coalesce(d.valid_to, 'infinity')
    QUALIFY row_number() OVER (
        PARTITION BY c.charge_id ORDER BY d.valid_from DESC, d.customer_key DESC) = 1
)
SELECT charged_at::DATE AS charge_date, plan_tier, account_status, count(*) AS charges,
    count(*) - count(customer_key) AS unmatched, sum(coalesce(amount, 0))::DECIMAL(22, 2) AS revenue
FROM booked GROUP BY ALL
