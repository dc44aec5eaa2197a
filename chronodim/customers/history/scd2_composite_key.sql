-- Type 2 history per customer and product.
WITH revisions AS (
    SELECT *, struct_pack(seats, monthly_fee, renews_on, auto_renew, add_ons, billing) AS state
    FROM src_subscriptions
    QUALIFY revision_id = max(revision_id) OVER (PARTITION BY customer_id, product_code, updated_at)
), starts AS (
    SELECT *, updated_at AS valid_from FROM revisions
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY customer_id, product_code ORDER BY updated_at)
)
SELECT customer_id, product_code,
    seats, monthly_fee, renews_on, auto_renew, add_ons, billing, valid_from,
    lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY customer_id, product_code ORDER BY valid_from)
