SELECT s.elexon_bm_unit, l.lead_party_name AS current_party, s.lead_party_name AS former_party,
       max(s.ingested_at) AS former_seen
FROM stg_units s
JOIN latest_units l ON s.elexon_bm_unit = l.elexon_bm_unit
WHERE s.ingested_at < l.ingested_at AND s.lead_party_name IS DISTINCT FROM l.lead_party_name
GROUP BY s.elexon_bm_unit, l.lead_party_name, s.lead_party_name
