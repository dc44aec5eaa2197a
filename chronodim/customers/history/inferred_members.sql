-- One placeholder version per customer with charges before their first version.
WITH first_versions AS (
    SELECT customer_id, min(valid_from) AS valid_to FROM dim_customer_scd2 GROUP BY customer_id
), early AS (
    SELECT customer_id, valid_to, ('0x' || left(md5(customer_id::TEXT), 4))::BIGINT AS lane,
        min(charged_at) AS valid_from, count(DISTINCT charge_id) AS early_charges
    FROM usage_charges LEFT JOIN first_versions USING (customer_id)
    WHERE customer_id IS NOT NULL AND charged_at < coalesce(valid_to, 'infinity')
    GROUP BY ALL
)
SELECT (SELECT coalesce(max(customer_key), 0) FROM dim_customer_scd2) + 1 + lane
        + 65536 * (row_number() OVER (PARTITION BY lane ORDER BY customer_id) - 1) AS customer_key,
    customer_id, valid_from, valid_to, valid_to IS NULL AS is_current, early_charges
FROM early
