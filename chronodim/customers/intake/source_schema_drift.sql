-- Per landed file, the columns that it adds to or lacks of the declared ones.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(raw_line) THEN
        CASE WHEN json_type(raw_line) = 'OBJECT'
            AND len(json_keys(raw_line)) = list_unique(json_keys(raw_line)) THEN raw_line::JSON END
        END AS doc
    FROM src_customer_lines
), files AS (
    SELECT file_name, count(*) AS lines, count(doc) AS objects,
        list_distinct(flatten(list(coalesce(json_keys(doc), [])))) AS found,
        ['customer_id', 'email', 'city', 'plan_tier', 'account_status', 'updated_at'] AS declared
    FROM objects GROUP BY file_name
)
SELECT file_name, lines, objects,
    list_sort([c FOR c IN found IF NOT list_contains(declared, c)]) AS extra_columns,
    list_sort([c FOR c IN declared IF NOT list_contains(found, c)]) AS missing_columns,
    list_sort(found) = list_sort(declared) AS loadable
FROM files
