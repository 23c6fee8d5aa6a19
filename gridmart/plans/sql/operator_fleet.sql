SELECT u.lead_party_name, u.lead_party_id, CAST(count(*) AS BIGINT) AS units,
       sum(u.generation_capacity) AS fleet_capacity_mw,
       COALESCE(list_sort(list_distinct(list(u.fuel_type) FILTER (WHERE u.fuel_type IS NOT NULL))), CAST([] AS VARCHAR[])) AS fuels,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM generating g WHERE g.bm_unit = u.elexon_bm_unit)) AS BIGINT)
           AS generating_units
FROM latest_units u
GROUP BY u.lead_party_name, u.lead_party_id
