-- The feed's inserts, numbered on from the highest stored history key.
SELECT *, row_number() OVER (ORDER BY committed_at, change_id)
    + (SELECT coalesce(max(history_key), 0) FROM dim_customer_scd4_history) AS history_key
FROM (
    SELECT DISTINCT change_id, customer_id, committed_at
    FROM src_customers_stream WHERE change_action = 'INSERT'
)
