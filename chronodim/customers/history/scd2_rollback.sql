-- The Type 2 table without the loads made after the audit time.
SELECT * REPLACE (
    if(valid_to > TIMESTAMP '2024-01-01 12:00:00', NULL, valid_to) AS valid_to,
    if(valid_to > TIMESTAMP '2024-01-01 12:00:00', true, is_current) AS is_current)
FROM dim_customer_scd2 WHERE dbt_created_at <= TIMESTAMP '2024-01-01 12:00:00'
