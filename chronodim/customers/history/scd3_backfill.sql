-- Each customer's last values, and for each column the value that its last change replaced.
WITH observations AS (
    SELECT * FROM src_customer_updates
    WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY update_id DESC) = 1
), paired AS (
    SELECT *, lag(observations, 1, observations)
        OVER (PARTITION BY customer_id ORDER BY updated_at) AS earlier
    FROM observations
), marked AS (
    SELECT *, city IS DISTINCT FROM earlier.city AS city_moved,
        plan_tier IS DISTINCT FROM earlier.plan_tier AS plan_tier_moved,
        account_status IS DISTINCT FROM earlier.account_status AS status_moved
    FROM paired
)
SELECT customer_id,
    arg_max_null(city, updated_at) AS city,
    arg_max_null(earlier.city, updated_at) FILTER (city_moved) AS prev_city,
    max(updated_at) FILTER (city_moved) AS city_changed_at,
    arg_max_null(plan_tier, updated_at) AS plan_tier,
    arg_max_null(earlier.plan_tier, updated_at) FILTER (plan_tier_moved) AS prev_plan_tier,
    max(updated_at) FILTER (plan_tier_moved) AS plan_changed_at,
    arg_max_null(account_status, updated_at) AS account_status,
    arg_max_null(earlier.account_status, updated_at) FILTER (status_moved) AS prev_account_status,
    max(updated_at) FILTER (status_moved) AS status_changed_at
FROM marked GROUP BY customer_id
