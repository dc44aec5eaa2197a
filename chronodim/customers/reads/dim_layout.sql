-- The current versions of the snapshot's customers.
SELECT * FROM dim_customer_scd2 SEMI JOIN src_customers USING (customer_id) WHERE is_current
