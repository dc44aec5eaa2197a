-- Per month and attribute, the changes from one version to the next.
WITH cells AS (
    SELECT *,
        translate(trim(value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS folded
    FROM dim_customer_scd2 UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (email, city, plan_tier, account_status))
), changed AS (
    SELECT *, lag(value) OVER w AS old, lag(folded) OVER w AS old_folded FROM cells
    WINDOW w AS (PARTITION BY customer_id, column_name ORDER BY valid_from, customer_key)
    QUALIFY row_number() OVER w > 1 AND value IS DISTINCT FROM old
)
SELECT date_trunc('month', valid_from)::DATE AS change_month, column_name, count(*) AS changes,
    count(DISTINCT customer_id) AS customers, count(*) - count(value) AS to_null,
    count(*) - count(old) AS from_null, count(*) FILTER (together = 1) AS sole_changes,
    count(*) FILTER (folded = old_folded) AS cosmetic
FROM (SELECT *, count(*) OVER (PARTITION BY customer_key) AS together FROM changed)
GROUP BY ALL
