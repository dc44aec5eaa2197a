-- Later subscription revisions merged into earlier ones, in three modes.
WITH newest AS (
    SELECT customer_id, product_code, seats, monthly_fee, renews_on, updated_at
    FROM src_subscriptions
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, product_code, updated_at < TIMESTAMP '2024-01-01 12:00:00'
        ORDER BY updated_at DESC, revision_id DESC) = 1
), target AS (
    SELECT * FROM newest WHERE updated_at < TIMESTAMP '2024-01-01 12:00:00'
), delta AS (
    SELECT * FROM newest WHERE updated_at >= TIMESTAMP '2024-01-01 12:00:00'
), updated AS (
    SELECT customer_id, product_code, d.seats, d.monthly_fee, t.renews_on, d.updated_at
    FROM target t JOIN delta d USING (customer_id, product_code)
    WHERE t.seats IS DISTINCT FROM d.seats OR t.monthly_fee IS DISTINCT FROM d.monthly_fee
)
SELECT unnest(['upsert', 'update_only']) AS merge_mode, * FROM updated
UNION ALL
SELECT unnest(['upsert', 'update_only']), *
FROM target ANTI JOIN updated USING (customer_id, product_code)
UNION ALL
SELECT unnest(['upsert', 'insert_only']), *
FROM delta ANTI JOIN target USING (customer_id, product_code)
UNION ALL
SELECT 'insert_only', * FROM target
