, trimmed AS (
    SELECT response_id, dataset, request_date, request_period, received_at,
           regexp_replace(body, '^\s+|\s+$', '', 'g') AS t
    FROM api_responses WHERE dataset = 'MID'
), kinds AS (
    SELECT *,
           CASE WHEN t = '' OR NOT json_valid(t) THEN 'malformed'
                WHEN json_type(t) = 'ARRAY' THEN 'list'
                WHEN json_type(t) = 'OBJECT' THEN
                     CASE WHEN json_type(t, '$.data') = 'ARRAY' THEN 'object' ELSE 'no_data' END
                ELSE 'scalar' END AS kind
    FROM trimmed
), stamps AS (
    SELECT request_date, max(received_at) AS ingested_at
    FROM kinds WHERE kind IN ('list', 'object') GROUP BY request_date
), recs AS (
    SELECT request_date,
           unnest(list_filter(CASE kind WHEN 'list' THEN CAST(t AS JSON[])
                                        ELSE CAST(json_extract(t, '$.data') AS JSON[]) END,
                              lambda e: json_type(e) = 'OBJECT')) AS rec
    FROM kinds WHERE kind IN ('list', 'object')
)
SELECT json_extract_string(rec, '$.settlementDate') AS settlementDate,
       CAST(json_extract_string(rec, '$.settlementPeriod') AS BIGINT) AS settlementPeriod,
       json_extract_string(rec, '$.dataProvider') AS dataProvider,
       json_extract_string(rec, '$.price') AS price,
       json_extract_string(rec, '$.volume') AS volume,
       json_extract_string(rec, '$.startTime') AS startTime,
       s.ingested_at,
       r.request_date AS settlement_date
FROM recs r JOIN stamps s ON r.request_date IS NOT DISTINCT FROM s.request_date
WHERE json_extract_string(rec, '$.settlementDate') = strftime(r.request_date, '%Y-%m-%d')
