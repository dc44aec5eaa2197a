-- Each version's faults, alone and against the customer's earlier versions.
WITH linked AS (
    SELECT *, lag(valid_to) OVER w AS previous_end, lag(hashdiff) OVER w AS previous_hash,
        max(coalesce(valid_to, 'infinity'))
            OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM dim_customer_scd2 WHERE valid_to IS NULL OR valid_to > valid_from
    WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from, customer_key)
)
SELECT customer_key, 'flag_mismatch' AS finding, customer_id
FROM dim_customer_scd2 WHERE is_current = (valid_to IS NOT NULL)
UNION ALL
SELECT customer_key, 'empty_window', customer_id FROM dim_customer_scd2 WHERE valid_to <= valid_from
UNION ALL
SELECT customer_key, if(valid_from < reach, 'overlap', 'gap'), customer_id
FROM linked WHERE valid_from != reach
UNION ALL
SELECT customer_key, 'redundant', customer_id
FROM linked WHERE previous_end = valid_from AND previous_hash = hashdiff
