-- The current table as the extracts had left it at two past times.
WITH seen AS (
    SELECT * REPLACE (first_value(email) OVER w AS email),
        [city, plan_tier, account_status]
            IS DISTINCT FROM lag([city, plan_tier, account_status]) OVER w AS writes
    FROM (SELECT DISTINCT * FROM src_customers_daily)
    WINDOW w AS (PARTITION BY customer_id ORDER BY extracted_at)
), instants AS (
    SELECT unnest([TIMESTAMP '2024-04-03 00:00:00', TIMESTAMP '2024-04-05 12:00:00']) AS as_of
)
SELECT as_of, customer_id, email, city, plan_tier, account_status, extracted_at AS dbt_updated_at
FROM instants JOIN seen ON writes AND extracted_at <= as_of
QUALIFY row_number() OVER (PARTITION BY as_of, customer_id ORDER BY extracted_at DESC) = 1
