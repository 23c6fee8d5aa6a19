, named AS (
    SELECT lower(trim(lead_party_name)) AS folded_name, lead_party_name, lead_party_id
    FROM latest_units WHERE lead_party_name IS NOT NULL
)
SELECT folded_name, list_sort(list_distinct(list(lead_party_name))) AS names,
       COALESCE(list_sort(list_distinct(list(lead_party_id) FILTER (WHERE lead_party_id IS NOT NULL))), CAST([] AS VARCHAR[])) AS ids,
       CAST(count(*) AS BIGINT) AS units
FROM named GROUP BY folded_name
HAVING count(DISTINCT lead_party_name) > 1 OR count(DISTINCT lead_party_id) > 1
