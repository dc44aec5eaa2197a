-- Every version with the plan before its own and the customer's present plan.
WITH marked AS (
    SELECT *, CASE WHEN row_number() OVER w > 1 AND plan_tier IS DISTINCT FROM lag(plan_tier) OVER w
        THEN {'plan': lag(plan_tier) OVER w, 'since': valid_from} END AS change
    FROM dim_customer_scd2 WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from, customer_key)
), latest AS (
    SELECT * FROM dim_customer_scd2 WHERE is_current
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY valid_from DESC, customer_key DESC) = 1
)
SELECT m.customer_key, m.customer_id, m.valid_from, m.valid_to, m.plan_tier,
    (last_value(change IGNORE NULLS) OVER w).plan AS prev_plan_tier,
    (last_value(change IGNORE NULLS) OVER w).since AS plan_changed_at,
    l.plan_tier AS current_plan_tier
FROM marked m LEFT JOIN latest l ON l.customer_id = m.customer_id
WINDOW w AS (PARTITION BY m.customer_id ORDER BY m.valid_from, m.customer_key)
