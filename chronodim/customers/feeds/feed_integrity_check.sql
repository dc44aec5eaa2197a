-- The feed's records that contradict the row before them, or lack their other half.
WITH records AS (
    SELECT DISTINCT *, struct_pack(email, city, plan_tier, account_status, updated_at) AS image
    FROM src_customers_stream WHERE change_action IN ('INSERT', 'DELETE')
), snapshot AS (
    SELECT customer_id, struct_pack(email, city, plan_tier, account_status, updated_at) AS start
    FROM src_customers
), replayed AS (
    SELECT *, lag(if(change_action = 'INSERT', image, NULL), 1, start)
        OVER (PARTITION BY customer_id ORDER BY committed_at, change_id) AS existing
    FROM records LEFT JOIN snapshot USING (customer_id)
)
SELECT change_id, 'insert_over_existing' AS finding, customer_id FROM replayed
WHERE change_action = 'INSERT' AND existing IS NOT NULL
UNION ALL
SELECT change_id, if(existing IS NULL, 'delete_of_absent', 'stale_image'), customer_id FROM replayed
WHERE change_action = 'DELETE' AND existing IS DISTINCT FROM image
UNION ALL
SELECT change_id, 'unpaired_update', customer_id FROM records r
WHERE is_update AND NOT EXISTS (
    FROM records o WHERE o.is_update AND o.change_action != r.change_action
        AND o.customer_id = r.customer_id AND o.committed_at = r.committed_at)
