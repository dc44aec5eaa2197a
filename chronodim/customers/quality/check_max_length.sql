-- Per attribute of the update log, the values longer than declared.
WITH limits (column_name, max_length) AS (
    VALUES ('email', 200), ('city', 100), ('plan_tier', 50), ('account_status', 20)
), cells AS (
    FROM src_customer_updates
    UNPIVOT (value FOR column_name IN (email, city, plan_tier, account_status))
)
SELECT column_name, max_length, count(value) AS values_checked,
    count(*) FILTER (length(value) > max_length) AS too_long, max(length(value))::INT AS longest
FROM limits LEFT JOIN cells USING (column_name) GROUP BY column_name, max_length
