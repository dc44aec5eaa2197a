-- Three not-null tests and one unique test on each source.
WITH sources AS (
    SELECT 'src_customers' AS source_name, count(*) AS rows_checked,
        [count(*) - count(customer_id), count(*) - count(email), count(*) - count(updated_at), (
            SELECT count(customer_id)
            FROM (SELECT customer_id FROM src_customers GROUP BY ALL HAVING count(*) > 1)
        )] AS counts
    FROM src_customers
    UNION ALL
    SELECT 'src_customer_updates' AS source_name, count(*) AS rows_checked,
        [count(*) - count(customer_id), count(*) - count(email), count(*) - count(updated_at), (
            SELECT count(customer_id)
            FROM (SELECT customer_id FROM src_customer_updates GROUP BY ALL HAVING count(*) > 1)
        )] AS counts
    FROM src_customer_updates
)
SELECT *, failures = 0 AS passed
FROM (
    SELECT source_name, unnest(['not_null', 'not_null', 'not_null', 'unique']) AS test_name,
        unnest(['customer_id', 'email', 'updated_at', 'customer_id']) AS column_name,
        rows_checked, unnest(counts) AS failures
    FROM sources
)
