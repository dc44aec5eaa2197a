-- Event-time history after applying the extracts one at a time.
WITH RECURSIVE seen AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY extracted_at) AS run, customer_id,
        email, city, plan_tier, account_status,
        md5(concat(email, '|', city, '|', plan_tier, '|', account_status)) AS hashdiff,
        updated_at AS valid_from
    FROM src_customers_daily
), stored AS (
    SELECT run AS after_run, * FROM seen WHERE run = 1
    UNION ALL (
        WITH candidates AS (
            SELECT * REPLACE (after_run + 1 AS after_run) FROM stored
            WHERE after_run < (SELECT max(run) FROM seen)
            UNION ALL
            SELECT run, * FROM seen WHERE run = (SELECT max(after_run) + 1 FROM stored)
        ), changing AS (
            SELECT * FROM candidates
            QUALIFY hashdiff IS DISTINCT FROM
                lag(hashdiff) OVER (PARTITION BY customer_id ORDER BY valid_from, run)
        ), replaced AS (
            SELECT * FROM changing
            QUALIFY run = max(run) OVER (PARTITION BY customer_id, valid_from)
        )
        SELECT * FROM replaced
        QUALIFY hashdiff IS DISTINCT FROM
            lag(hashdiff) OVER (PARTITION BY customer_id ORDER BY valid_from)
    )
)
SELECT customer_id, email, city, plan_tier, account_status, hashdiff, valid_from,
    lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM stored WHERE after_run = (SELECT max(run) FROM seen)
WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
