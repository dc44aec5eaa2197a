-- Every inserted row image of the feed, once.
SELECT DISTINCT change_id, customer_id, city, plan_tier, account_status,
    TIMESTAMP '2024-07-01 12:00:00' AS changed_at, 'stream_task' AS changed_by
FROM src_customers_stream WHERE change_action = 'INSERT'
