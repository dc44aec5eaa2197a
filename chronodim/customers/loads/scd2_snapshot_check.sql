-- History over the extracts: a version lasts until the first extract that does not repeat it.
WITH runs AS (
    SELECT extracted_at, lag(extracted_at) OVER w AS previous_at,
        lead(extracted_at) OVER w AS next_at
    FROM (SELECT DISTINCT extracted_at FROM src_customers_daily)
    WINDOW w AS (ORDER BY extracted_at)
), seen AS (
    SELECT DISTINCT *, [email, city, plan_tier, account_status] AS state
    FROM src_customers_daily JOIN runs USING (extracted_at)
), marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER w
        OR previous_at != lag(extracted_at) OVER w AS opens
    FROM seen WINDOW w AS (PARTITION BY customer_id ORDER BY extracted_at)
), numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS version_no
    FROM marked
)
SELECT customer_id, email, city, plan_tier, account_status, updated_at, extracted_at AS valid_from,
    first_value(next_at) OVER w AS valid_to, first_value(next_at) OVER w IS NULL AS is_current
FROM numbered
WINDOW w AS (PARTITION BY customer_id, version_no ORDER BY extracted_at DESC)
QUALIFY opens
