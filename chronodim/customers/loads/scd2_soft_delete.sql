-- The Type 2 table with the current rows of missing customers closed.
WITH departed AS (
    SELECT * FROM dim_customer_scd2 ANTI JOIN src_customers USING (customer_id) WHERE is_current
)
SELECT * FROM dim_customer_scd2 ANTI JOIN departed USING (customer_key)
UNION ALL
SELECT * REPLACE (TIMESTAMP '2024-04-07 12:00:00' AS valid_to, false AS is_current) FROM departed
