-- The Type 3 table after every daily extract, worked out in one pass.
WITH states AS (
    SELECT *, TIMESTAMP '-infinity' AS extracted_at FROM dim_customer_scd3
    UNION BY NAME
    SELECT * EXCLUDE (updated_at), extracted_at AS dbt_updated_at FROM src_customers_daily
), writes AS (
    SELECT *, row_number() OVER w = 1 AS is_first, lag(plan_tier) OVER w AS old_plan
    FROM states
    WINDOW w AS (PARTITION BY customer_id ORDER BY extracted_at)
    QUALIFY [city, plan_tier, account_status]
        IS DISTINCT FROM lag([city, plan_tier, account_status]) OVER w
), last_writes AS (
    SELECT DISTINCT ON (customer_id) * FROM writes ORDER BY extracted_at DESC
), last_plans AS (
    SELECT DISTINCT ON (customer_id) customer_id,
        if(is_first, prev_plan_tier, old_plan) AS prev_plan_tier,
        if(is_first, plan_changed_at, extracted_at) AS plan_changed_at
    FROM writes WHERE is_first OR plan_tier IS DISTINCT FROM old_plan
    ORDER BY extracted_at DESC
), added AS (
    SELECT * FROM writes WHERE is_first AND customer_key IS NULL
), numbered AS (
    SELECT *, 1 + lane + 65536 * (
        row_number() OVER (PARTITION BY extracted_at, lane ORDER BY customer_id) - 1) AS number
    FROM (SELECT *, ('0x' || left(md5(customer_id::TEXT), 4))::BIGINT AS lane FROM added)
), bases AS (
    SELECT extracted_at, (SELECT coalesce(max(customer_key), 0) FROM dim_customer_scd3)
        + sum(max(number)) OVER (ORDER BY extracted_at)::BIGINT - max(number) AS base
    FROM numbered GROUP BY extracted_at
), customers AS (
    SELECT customer_key, customer_id, email FROM dim_customer_scd3
    UNION ALL
    SELECT base + number, customer_id, email FROM numbered JOIN bases USING (extracted_at)
)
SELECT c.*, w.city, w.plan_tier, p.prev_plan_tier, w.account_status, w.dbt_updated_at,
    p.plan_changed_at
FROM customers c JOIN last_writes w USING (customer_id) JOIN last_plans p USING (customer_id)
