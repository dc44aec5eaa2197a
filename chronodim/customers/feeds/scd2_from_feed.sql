-- Type 2 history by commit time, from the snapshot and the feed.
WITH points AS (
    SELECT *, TIMESTAMP '2024-04-07 12:00:00' AS valid_from, 'INSERT' AS change_action
    FROM src_customers
    UNION ALL BY NAME
    SELECT *, committed_at AS valid_from FROM src_customers_stream
    WHERE change_action = 'INSERT' OR (change_action = 'DELETE' AND NOT is_update)
), survivors AS (
    SELECT *, if(change_action = 'INSERT', [email, city, plan_tier, account_status], NULL) AS state
    FROM points
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, valid_from ORDER BY change_id DESC NULLS LAST) = 1
), remaining AS (
    SELECT * FROM survivors WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
    QUALIFY state IS NULL OR state IS DISTINCT FROM lag(state) OVER w
)
SELECT customer_id, email, city, plan_tier, account_status, valid_from,
    lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM remaining WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
QUALIFY state IS NOT NULL
