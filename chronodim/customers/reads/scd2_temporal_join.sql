-- The periods shared by a subscription's revision and its customer's version.
WITH kept AS (
    SELECT * FROM src_subscriptions
    QUALIFY revision_id = max(revision_id) OVER (PARTITION BY customer_id, product_code, updated_at)
), revisions AS (
    SELECT *,
        lead(updated_at) OVER (PARTITION BY customer_id, product_code ORDER BY updated_at) AS ends
    FROM kept
), pairs AS (
    SELECT revision_id, customer_key, customer_id, product_code, seats, monthly_fee,
        plan_tier, account_status,
        greatest(updated_at, d.valid_from) AS valid_from, least(ends, d.valid_to) AS valid_to
    FROM revisions JOIN dim_customer_scd2 d USING (customer_id)
)
SELECT * FROM pairs WHERE valid_from < coalesce(valid_to, 'infinity')
