-- Upload checks of each address list: first failing reason, or ok, and the element count.
WITH parsed AS (
    SELECT list_name, payload,
           json_valid(payload) AS is_json,
           CASE WHEN json_valid(payload) THEN json_type(payload) END AS shape
    FROM address_lists
),
arrays AS (
    SELECT list_name, is_json, shape,
           CASE WHEN shape = 'ARRAY' THEN json_array_length(payload) END AS n,
           CASE WHEN shape = 'ARRAY' THEN json_transform(payload, '["VARCHAR"]') END AS items
    FROM parsed
),
checked AS (
    SELECT list_name, n,
           CASE
               WHEN NOT is_json THEN 'not_json'
               WHEN shape <> 'ARRAY' THEN 'not_array'
               WHEN n = 0 THEN 'empty'
               WHEN len(list_filter(items, lambda x: x IS NULL OR length(x) <> 34)) > 0 THEN 'bad_length'
               WHEN len(list_distinct(items)) < len(items) THEN 'duplicate'
           END AS reason
    FROM arrays
)
SELECT list_name, CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS status, reason, n::INTEGER AS n_addresses
FROM checked
