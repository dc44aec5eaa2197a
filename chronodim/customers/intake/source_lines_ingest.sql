-- Each landed line's verdict, with its parsed values if it was accepted.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(raw_line) THEN
        CASE WHEN json_type(raw_line) = 'OBJECT'
            AND len(json_keys(raw_line)) = list_unique(json_keys(raw_line)) THEN raw_line::JSON END
        END AS doc
    FROM src_customer_lines
), fields AS (
    SELECT line_id, file_name, doc,
        CASE WHEN json_type(doc, '$.customer_id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.customer_id' AS BIGINT) END AS customer_id,
        doc ->> '$.email' AS email, doc ->> '$.city' AS city, doc ->> '$.plan_tier' AS plan_tier,
        doc ->> '$.account_status' AS account_status,
        CASE WHEN json_type(doc, '$.updated_at') IS NULL THEN TIMESTAMP '2024-04-07 12:00:00'
            WHEN regexp_full_match(doc ->> '$.updated_at', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(doc ->> '$.updated_at', '%Y-%m-%d %H:%M:%S') END AS updated_at
    FROM objects
), judged AS (
    SELECT *, CASE WHEN doc IS NULL THEN 'malformed'
        WHEN customer_id IS NULL AND json_type(doc, '$.customer_id') != 'NULL'
            OR updated_at IS NULL AND json_type(doc, '$.updated_at') != 'NULL'
            OR json_type(doc, '$.email') NOT IN ('VARCHAR', 'NULL')
            OR json_type(doc, '$.city') NOT IN ('VARCHAR', 'NULL')
            OR json_type(doc, '$.plan_tier') NOT IN ('VARCHAR', 'NULL')
            OR json_type(doc, '$.account_status') NOT IN ('VARCHAR', 'NULL') THEN 'bad_type'
        WHEN customer_id IS NULL OR updated_at IS NULL THEN 'missing_required'
        WHEN length(email) > 200 OR length(city) > 100 OR length(plan_tier) > 50
            OR length(account_status) > 20 THEN 'too_long'
        ELSE 'accepted' END AS verdict
    FROM fields
)
SELECT line_id, file_name, verdict, customer_id, email, city, plan_tier, account_status, updated_at
FROM judged WHERE verdict = 'accepted'
UNION ALL BY NAME
SELECT line_id, file_name, verdict FROM judged WHERE verdict != 'accepted'
