-- For each customer, the least and the number of the customers reachable by shared addresses.
WITH RECURSIVE held AS (
    SELECT DISTINCT customer_id,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS address
    FROM (SELECT customer_id, email FROM dim_customer_scd2
        UNION SELECT customer_id, email FROM src_customers)
), personal AS (
    SELECT * FROM held WHERE address != '' QUALIFY count(*) OVER (PARTITION BY address) <= 20
), reachable AS (
    SELECT customer_id, customer_id AS other FROM held
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reachable r JOIN personal a ON a.customer_id = r.other JOIN personal b USING (address)
)
SELECT customer_id, min(other) AS durable_id, count(*) AS group_size
FROM reachable GROUP BY customer_id
