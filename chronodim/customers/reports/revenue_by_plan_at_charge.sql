-- Monthly revenue by the plan held when charged, after loading the snapshot.
WITH hashed AS (
    SELECT *, md5(concat(email, '|', city, '|', plan_tier, '|', account_status)) AS hashdiff
    FROM src_customers
), live AS (
    SELECT * FROM dim_customer_scd2 WHERE is_current
), opened AS (
    SELECT * FROM hashed s
    WHERE customer_id NOT IN (SELECT customer_id FROM live)
        OR EXISTS (FROM live d WHERE d.customer_id = s.customer_id AND d.hashdiff != s.hashdiff)
), closing AS (
    SELECT * FROM live
    WHERE customer_id IN (SELECT customer_id FROM opened)
        OR customer_id NOT IN (SELECT customer_id FROM src_customers)
), loaded AS (
    SELECT customer_key, customer_id, plan_tier, valid_from,
        if(customer_key IN (SELECT customer_key FROM closing),
            TIMESTAMP '2024-04-07 12:00:00', valid_to) AS valid_to
    FROM dim_customer_scd2
    UNION ALL
    SELECT (SELECT coalesce(max(customer_key), 0) + 1 FROM dim_customer_scd2),
        customer_id, plan_tier, TIMESTAMP '2024-04-07 12:00:00', NULL
    FROM opened
), booked AS (
    SELECT c.charge_id, c.customer_id, c.charged_at, c.amount,
        d.customer_key, d.plan_tier
    FROM usage_charges c
    LEFT JOIN loaded d ON d.customer_id = c.customer_id
        AND d.valid_from <= c.charged_at AND c.charged_at < coalesce(d.valid_to, 'infinity')
    QUALIFY row_number() OVER (
        PARTITION BY c.charge_id ORDER BY d.valid_from DESC, d.customer_key DESC) = 1
)
SELECT date_trunc('month', charged_at)::DATE AS charge_month, customer_key IS NOT NULL AS matched,
    plan_tier, count(*) AS charges, count(DISTINCT customer_id) AS customers,
    sum(coalesce(amount, 0))::DECIMAL(22, 2) AS revenue
FROM booked GROUP BY ALL
