, trimmed AS (
    SELECT response_id, dataset, request_date, request_period, received_at,
           regexp_replace(body, '^\s+|\s+$', '', 'g') AS t
    FROM api_responses
), kinds AS (
    SELECT *,
           CASE WHEN t = '' OR NOT json_valid(t) THEN 'malformed'
                WHEN json_type(t) = 'ARRAY' THEN 'list'
                WHEN json_type(t) = 'OBJECT' THEN
                     CASE WHEN json_type(t, '$.data') = 'ARRAY' THEN 'object' ELSE 'no_data' END
                ELSE 'scalar' END AS kind
    FROM trimmed
), lists AS (
    SELECT response_id, dataset,
           list_filter(CASE kind WHEN 'list' THEN CAST(t AS JSON[])
                                 ELSE CAST(json_extract(t, '$.data') AS JSON[]) END,
                       lambda e: json_type(e) = 'OBJECT') AS l
    FROM kinds WHERE kind IN ('list', 'object')
), numbered AS (
    SELECT response_id, dataset, unnest(l) AS rec, unnest(generate_series(1, len(l))) AS ordinal FROM lists
)
SELECT response_id, dataset, CAST(ordinal AS INTEGER) AS ordinal, CAST(json(rec) AS VARCHAR) AS record FROM numbered
