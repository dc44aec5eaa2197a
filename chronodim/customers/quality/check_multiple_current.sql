-- Customers with more than one current row.
SELECT customer_id, count(*) FILTER (is_current) AS current_rows
FROM dim_customer_scd2 GROUP BY customer_id HAVING current_rows > 1
