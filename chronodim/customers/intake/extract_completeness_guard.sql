-- Each extract judged against the last accepted one before it.
WITH RECURSIVE present AS (
    SELECT DISTINCT extracted_at, customer_id FROM src_customers_daily
), sizes AS (
    SELECT extracted_at, count(*) AS customers, row_number() OVER (ORDER BY extracted_at) AS n
    FROM present GROUP BY extracted_at
), shared AS (
    SELECT a.extracted_at AS earlier, b.extracted_at AS later, count(*) AS customers
    FROM present a JOIN present b USING (customer_id) GROUP BY ALL
), judged AS (
    SELECT n, extracted_at, NULL::TIMESTAMP AS baseline_at, customers, 0::BIGINT AS missing,
        customers AS arrived, true AS accepted
    FROM sizes WHERE n = 1
    UNION ALL
    SELECT e.n, e.extracted_at, b.extracted_at, e.customers,
        b.customers - coalesce(s.customers, 0), e.customers - coalesce(s.customers, 0),
        20 * (b.customers - coalesce(s.customers, 0)) <= b.customers
    FROM judged j
    JOIN sizes e ON e.n = j.n + 1
    JOIN sizes b ON b.extracted_at = if(j.accepted, j.extracted_at, j.baseline_at)
    LEFT JOIN shared s ON s.earlier = b.extracted_at AND s.later = e.extracted_at
)
SELECT * EXCLUDE (n) FROM judged
