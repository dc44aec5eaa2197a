-- Type 2 history from the whole update log, a version starting wherever a value changes.
WITH observations AS (
    SELECT * FROM src_customer_updates
    WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY update_id DESC) = 1
), starts AS (
    SELECT *, updated_at AS valid_from, [email, city, plan_tier, account_status] AS state
    FROM observations
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY updated_at)
)
SELECT customer_id, email, city, plan_tier, account_status, valid_from,
    lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
