-- Versions per customer and in all.
SELECT customer_id, count(*) AS versions, count(*) FILTER (is_current) AS current_versions,
    min(valid_from) AS first_valid_from, max(valid_from) AS last_valid_from
FROM dim_customer_scd2 GROUP BY ROLLUP (customer_id)
