-- The feed's distinct records per commit date, by kind.
SELECT committed_at::DATE AS commit_date, count(*) AS records,
    count(*) FILTER (change_action = 'INSERT' AND NOT is_update) AS inserts,
    count(*) FILTER (change_action = 'INSERT' AND is_update) AS updates,
    count(*) FILTER (change_action = 'DELETE' AND NOT is_update) AS deletes,
    max(committed_at) AS last_committed_at
FROM (SELECT DISTINCT * FROM src_customers_stream) GROUP BY ALL
