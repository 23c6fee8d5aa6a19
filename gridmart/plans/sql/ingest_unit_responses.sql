, trimmed AS (
    SELECT response_id, dataset, request_date, request_period, received_at,
           regexp_replace(body, '^\s+|\s+$', '', 'g') AS t
    FROM api_responses WHERE dataset = 'BMUNITS'
), kinds AS (
    SELECT *,
           CASE WHEN t = '' OR NOT json_valid(t) THEN 'malformed'
                WHEN json_type(t) = 'ARRAY' THEN 'list'
                WHEN json_type(t) = 'OBJECT' THEN
                     CASE WHEN json_type(t, '$.data') = 'ARRAY' THEN 'object' ELSE 'no_data' END
                ELSE 'scalar' END AS kind
    FROM trimmed
), stamps AS (
    SELECT max(received_at) AS ingested_at FROM kinds WHERE kind IN ('list', 'object')
), recs AS (
    SELECT request_date,
           unnest(list_filter(CASE kind WHEN 'list' THEN CAST(t AS JSON[])
                                        ELSE CAST(json_extract(t, '$.data') AS JSON[]) END,
                              lambda e: json_type(e) = 'OBJECT')) AS rec
    FROM kinds WHERE kind IN ('list', 'object')
)
SELECT json_extract_string(rec, '$.elexonBmUnit') AS elexonBmUnit,
       json_extract_string(rec, '$.nationalGridBmUnit') AS nationalGridBmUnit,
       json_extract_string(rec, '$.leadPartyName') AS leadPartyName,
       json_extract_string(rec, '$.leadPartyId') AS leadPartyId,
       json_extract_string(rec, '$.fuelType') AS fuelType,
       json_extract_string(rec, '$.bmUnitType') AS bmUnitType,
       json_extract_string(rec, '$.generationCapacity') AS generationCapacity,
       json_extract_string(rec, '$.demandCapacity') AS demandCapacity,
       json_extract_string(rec, '$.interconnectorId') AS interconnectorId,
       s.ingested_at
FROM recs r CROSS JOIN stamps s
