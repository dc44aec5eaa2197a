-- The Type 2 table with sound windows, flags and hashes.
WITH lasting AS (
    SELECT *, [email, city, plan_tier, account_status] AS state
    FROM dim_customer_scd2 WHERE valid_to IS NULL OR valid_to > valid_from
    QUALIFY customer_key = max(customer_key) OVER (PARTITION BY customer_id, valid_from)
), clipped AS (
    SELECT * REPLACE (least(valid_to, lead(valid_from) OVER w) AS valid_to)
    FROM lasting WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
), marked AS (
    SELECT *, valid_from IS DISTINCT FROM lag(valid_to) OVER w
        OR state IS DISTINCT FROM lag(state) OVER w AS opens
    FROM clipped WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
), numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY customer_id ORDER BY valid_from) AS run FROM marked
)
SELECT customer_key, customer_id, email, city, plan_tier, account_status,
    md5(concat(email, '|', city, '|', plan_tier, '|', account_status)) AS hashdiff, valid_from,
    first_value(valid_to) OVER w AS valid_to, first_value(valid_to) OVER w IS NULL AS is_current
FROM numbered WINDOW w AS (PARTITION BY customer_id, run ORDER BY valid_from DESC)
QUALIFY opens
