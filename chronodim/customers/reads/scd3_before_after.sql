-- Each customer's plan, previous plan and the direction of the move.
WITH ranked AS (
    SELECT *, ['free', 'starter', 'professional', 'enterprise'] AS plans,
        list_position(plans, plan_tier) - list_position(plans, prev_plan_tier) AS rise
    FROM dim_customer_scd3
)
SELECT customer_id, plan_tier, prev_plan_tier, plan_changed_at,
    CASE WHEN plan_changed_at IS NULL THEN 'never_changed'
        WHEN rise > 0 THEN 'upgrade' WHEN rise < 0 THEN 'downgrade' ELSE 'other' END AS movement
FROM ranked
