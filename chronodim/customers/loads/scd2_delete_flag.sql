-- The Type 2 table with missing customers closed and flagged.
SELECT * REPLACE (
    if(is_deleted, TIMESTAMP '2024-04-07 12:00:00', valid_to) AS valid_to,
    is_current AND NOT is_deleted AS is_current)
FROM (
    SELECT *,
        is_current AND customer_id NOT IN (SELECT customer_id FROM src_customers) AS is_deleted
    FROM dim_customer_scd2
)
