-- The set differences between each extract and the one before it.
WITH runs AS (
    SELECT extracted_at, lag(extracted_at) OVER w AS previous_at,
        lead(extracted_at) OVER w AS next_at
    FROM (SELECT DISTINCT extracted_at FROM src_customers_daily)
    WINDOW w AS (ORDER BY extracted_at)
), new AS (
    SELECT extracted_at, customer_id, email, city, plan_tier, account_status, updated_at
    FROM src_customers_daily JOIN runs USING (extracted_at) WHERE previous_at IS NOT NULL
), old AS (
    SELECT next_at, customer_id, email, city, plan_tier, account_status, updated_at
    FROM src_customers_daily JOIN runs USING (extracted_at) WHERE next_at IS NOT NULL
), records AS (
    SELECT *, 'INSERT' AS change_action FROM (FROM new EXCEPT FROM old)
    UNION ALL
    SELECT *, 'DELETE' FROM (FROM old EXCEPT FROM new)
)
SELECT extracted_at, customer_id, change_action,
    count(*) OVER (PARTITION BY extracted_at, customer_id) = 2 AS is_update,
    email, city, plan_tier, account_status, updated_at
FROM records
