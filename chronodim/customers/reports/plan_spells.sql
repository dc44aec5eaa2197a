-- Unbroken runs of versions on one plan.
WITH marked AS (
    SELECT *, (row_number() OVER w = 1 OR plan_tier IS DISTINCT FROM lag(plan_tier) OVER w
        OR valid_from > lag(valid_to) OVER w) IS TRUE AS opens
    FROM dim_customer_scd2 WHERE valid_to IS NULL OR valid_to > valid_from
    WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from, customer_key)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER w AS spell_no, row_number() OVER w AS version_no
    FROM marked WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from, customer_key)
)
SELECT customer_id, spell_no, plan_tier, min(valid_from) AS spell_from,
    arg_max_null(valid_to, version_no) AS spell_to, count(*) AS versions
FROM numbered GROUP BY ALL
