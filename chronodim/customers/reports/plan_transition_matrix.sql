-- Moves between plans per quarter.
WITH moved AS (
    SELECT customer_id, date_trunc('quarter', valid_from)::DATE AS quarter_start,
        lag(plan_tier) OVER w AS from_plan, plan_tier AS to_plan
    FROM dim_customer_scd2 WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from, customer_key)
    QUALIFY row_number() OVER w > 1 AND from_plan IS DISTINCT FROM to_plan
)
SELECT quarter_start, from_plan, to_plan, count(*) AS moves,
    count(DISTINCT customer_id) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY quarter_start, from_plan) AS share
FROM moved GROUP BY quarter_start, from_plan, to_plan
