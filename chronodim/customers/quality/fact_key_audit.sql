-- Invoices whose stored key is not that of the newest version covering them.
WITH expected AS (
    SELECT i.*, (
        SELECT arg_max(d.customer_key, (d.valid_from, d.customer_key)) FROM dim_customer_scd2 d
        WHERE d.customer_id = i.customer_id AND d.valid_from <= i.invoiced_at
            AND i.invoiced_at < coalesce(d.valid_to, 'infinity')
    ) AS expected_key
    FROM fct_invoices i
)
SELECT invoice_id, e.customer_id, e.customer_key, invoiced_at, amount, expected_key,
    CASE WHEN e.customer_key IS NULL THEN 'unkeyed'
        WHEN held.customer_key IS NULL THEN 'unknown_key'
        WHEN held.customer_id IS DISTINCT FROM e.customer_id THEN 'wrong_customer'
        WHEN invoiced_at < valid_from OR invoiced_at >= valid_to THEN 'outside_window'
        ELSE 'superseded' END AS finding
FROM expected e LEFT JOIN dim_customer_scd2 held ON held.customer_key = e.customer_key
WHERE e.customer_key IS DISTINCT FROM expected_key
