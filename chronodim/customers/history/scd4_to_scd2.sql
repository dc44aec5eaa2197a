-- The Type 4 history and current rows as numbered versions.
WITH logged AS (
    SELECT * FROM dim_customer_scd4_history
    QUALIFY history_key = min(history_key) OVER (PARTITION BY customer_id, changed_at)
), totals AS (
    SELECT customer_id, count(*) AS closed, max(changed_at) AS last_change
    FROM logged GROUP BY customer_id
)
SELECT customer_id, row_number() OVER w AS version_no, city, plan_tier, account_status,
    lag(changed_at) OVER w AS valid_from, changed_at AS valid_to, false AS is_current
FROM logged WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at)
UNION ALL
SELECT customer_id, coalesce(closed, 0) + 1, city, plan_tier, account_status,
    coalesce(last_change, dbt_updated_at), NULL, true
FROM dim_customer_scd4_current LEFT JOIN totals USING (customer_id)
