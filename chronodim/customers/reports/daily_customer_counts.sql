-- Customers by plan and status at noon of each day.
WITH instants AS (
    SELECT unnest(generate_series(
        TIMESTAMP '2022-01-01 12:00:00', TIMESTAMP '2024-03-31 12:00:00', INTERVAL 1 DAY)) AS t
), states AS (
    SELECT t, customer_id, plan_tier, account_status
    FROM instants JOIN dim_customer_scd2 ON valid_from <= t AND t < coalesce(valid_to, 'infinity')
    QUALIFY row_number() OVER (
        PARTITION BY t, customer_id ORDER BY valid_from DESC, customer_key DESC) = 1
)
SELECT t::DATE AS snapshot_date, plan_tier, account_status, count(*) AS customers
FROM states GROUP BY ALL
