-- The history rows that the daily extracts add to the Type 4 history.
WITH states AS (
    SELECT customer_id, TIMESTAMP '-infinity' AS extracted_at,
        [city, plan_tier, account_status] AS state
    FROM dim_customer_scd4_current
    UNION
    SELECT customer_id, extracted_at, [city, plan_tier, account_status] FROM src_customers_daily
), logged AS (
    SELECT *, lag(state) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS old
    FROM states QUALIFY old IS NOT NULL AND old IS DISTINCT FROM state
), numbered AS (
    SELECT *, 1 + lane + 65536 * (
        row_number() OVER (PARTITION BY extracted_at, lane ORDER BY customer_id) - 1) AS number
    FROM (SELECT *, ('0x' || left(md5(customer_id::TEXT), 4))::BIGINT AS lane FROM logged)
), bases AS (
    SELECT extracted_at, (SELECT coalesce(max(history_key), 0) FROM dim_customer_scd4_history)
        + sum(max(number)) OVER (ORDER BY extracted_at)::BIGINT - max(number) AS base
    FROM numbered GROUP BY extracted_at
)
SELECT base + number AS history_key, customer_id, old[1] AS city, old[2] AS plan_tier,
    old[3] AS account_status, extracted_at AS changed_at, 'pipeline' AS changed_by
FROM numbered JOIN bases USING (extracted_at)
