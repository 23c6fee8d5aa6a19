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
), counted AS (
    SELECT *,
           CASE kind WHEN 'list' THEN len(list_filter(CAST(t AS JSON[]), lambda e: json_type(e) = 'OBJECT'))
                     WHEN 'object' THEN len(list_filter(CAST(json_extract(t, '$.data') AS JSON[]), lambda e: json_type(e) = 'OBJECT'))
                     ELSE 0 END AS n
    FROM kinds
)
SELECT response_id, dataset, request_date,
       CASE WHEN kind IN ('list', 'object') THEN CASE WHEN n > 0 THEN 'records' ELSE 'empty' END ELSE kind END AS shape,
       CAST(CASE WHEN kind IN ('list', 'object') THEN n ELSE 0 END AS BIGINT) AS records
FROM counted
