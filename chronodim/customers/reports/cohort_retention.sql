-- Per monthly cohort and later month start, the customers who were active.
WITH cohorts AS (
    SELECT customer_id, date_trunc('month', min(valid_from))::TIMESTAMP AS cohort
    FROM dim_customer_scd2 GROUP BY customer_id
), instants AS (
    SELECT unnest(generate_series(
        (SELECT min(cohort) FROM cohorts), TIMESTAMP '2024-04-01', INTERVAL 1 MONTH)) AS t
), states AS (
    SELECT t, customer_id, account_status
    FROM instants JOIN dim_customer_scd2 ON valid_from <= t AND t < coalesce(valid_to, 'infinity')
    QUALIFY row_number() OVER (
        PARTITION BY t, customer_id ORDER BY valid_from DESC, customer_key DESC) = 1
)
SELECT cohort::DATE AS cohort_month, date_diff('month', cohort, t)::INT AS months_since,
    count(*) AS cohort_size, count(*) FILTER (account_status = 'active') AS active_customers,
    active_customers / cohort_size AS retention
FROM cohorts JOIN instants ON t > cohort LEFT JOIN states USING (t, customer_id)
GROUP BY cohort, t
