-- The attributes that differ between the starts of 2023 and 2024.
WITH instants AS (
    SELECT unnest([TIMESTAMP '2023-01-01 12:00:00', TIMESTAMP '2024-01-01 12:00:00']) AS t
), states AS (
    SELECT t, customer_id, email, city, plan_tier, account_status
    FROM instants JOIN dim_customer_scd2 ON valid_from <= t AND t < coalesce(valid_to, 'infinity')
    QUALIFY row_number() OVER (
        PARTITION BY t, customer_id ORDER BY valid_from DESC, customer_key DESC) = 1
), cells AS (
    FROM states UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (email, city, plan_tier, account_status))
)
SELECT customer_id, column_name,
    CASE WHEN o.t IS NULL THEN 'added' WHEN n.t IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    o.value AS old_value, n.value AS new_value
FROM (FROM cells WHERE year(t) = 2023) o
FULL JOIN (FROM cells WHERE year(t) = 2024) n USING (customer_id, column_name)
WHERE o.t IS NULL OR n.t IS NULL OR o.value IS DISTINCT FROM n.value
