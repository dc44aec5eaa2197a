-- Each customer's first record if a DELETE and last if an INSERT, unless they are equal.
WITH records AS (
    SELECT DISTINCT *, struct_pack(email, city, plan_tier, account_status, updated_at) AS image
    FROM src_customers_stream WHERE change_action IN ('INSERT', 'DELETE')
), ends AS (
    SELECT * FROM records
    WINDOW w AS (PARTITION BY customer_id ORDER BY committed_at, change_id)
    QUALIFY if(change_action = 'DELETE', lag(change_id) OVER w, lead(change_id) OVER w) IS NULL
)
SELECT customer_id, change_action, count(*) OVER w = 2 AS is_update, image.*
FROM ends WINDOW w AS (PARTITION BY customer_id)
QUALIFY count(*) OVER w = count(DISTINCT image) OVER w
