-- Customers with several current rows, and source customers with none.
WITH counted AS (
    SELECT customer_id, s.customer_id IS NOT NULL AS in_source,
        count(*) FILTER (d.is_current) AS current_rows
    FROM dim_customer_scd2 d FULL JOIN src_customers s USING (customer_id) GROUP BY ALL
)
SELECT *, 'multiple_current' AS violation FROM counted WHERE current_rows > 1
UNION ALL
SELECT *, 'no_current' FROM counted WHERE current_rows = 0 AND in_source
