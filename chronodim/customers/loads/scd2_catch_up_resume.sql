-- The Type 2 table after every daily extract, worked out in one pass rather than run by run.
WITH runs AS (
    SELECT extracted_at, lag(extracted_at) OVER w AS previous_at,
        lead(extracted_at) OVER w AS next_at
    FROM (SELECT DISTINCT extracted_at FROM src_customers_daily)
    WINDOW w AS (ORDER BY extracted_at)
), seen AS (
    SELECT DISTINCT *,
        md5(concat(email, '|', city, '|', plan_tier, '|', account_status)) AS hashdiff
    FROM src_customers_daily JOIN runs USING (extracted_at)
), stored AS (
    SELECT customer_id, list(DISTINCT hashdiff) AS hashes
    FROM dim_customer_scd2 WHERE is_current GROUP BY customer_id
), expected AS (
    -- The hashes of each customer's current rows as each run finds them.
    SELECT customer_id, extracted_at, hashes FROM stored JOIN runs ON previous_at IS NULL
    UNION ALL
    SELECT customer_id, next_at, [hashdiff] FROM seen WHERE next_at IS NOT NULL
), changes AS (
    SELECT *, lead(extracted_at) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS ends_at
    FROM expected FULL JOIN seen USING (customer_id, extracted_at)
    WHERE hashes IS DISTINCT FROM [hashdiff]
), first_changes AS (
    SELECT customer_id, min(extracted_at) AS closed_at FROM changes GROUP BY customer_id
), opened AS (
    SELECT * FROM changes WHERE hashdiff IS NOT NULL
), numbered AS (
    SELECT *, 1 + lane + 65536 * (
        row_number() OVER (PARTITION BY extracted_at, lane ORDER BY customer_id) - 1) AS number
    FROM (SELECT *, ('0x' || left(md5(customer_id::TEXT), 4))::BIGINT AS lane FROM opened)
), bases AS (
    SELECT extracted_at, (SELECT coalesce(max(customer_key), 0) FROM dim_customer_scd2)
        + sum(max(number)) OVER (ORDER BY extracted_at)::BIGINT - max(number) AS base
    FROM numbered GROUP BY extracted_at
)
SELECT d.* REPLACE (
    coalesce(closed_at, valid_to) AS valid_to, is_current AND closed_at IS NULL AS is_current)
FROM dim_customer_scd2 d LEFT JOIN first_changes f ON f.customer_id = d.customer_id AND is_current
UNION ALL
SELECT base + number, customer_id, email, city, plan_tier, account_status, hashdiff,
    extracted_at, ends_at, ends_at IS NULL, extracted_at
FROM numbered JOIN bases USING (extracted_at)
