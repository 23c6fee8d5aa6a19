, d AS (SELECT DISTINCT * FROM unit_register),
newest AS (SELECT elexonBmUnit, max(ingested_at) AS newest FROM unit_register WHERE elexonBmUnit IS NOT NULL GROUP BY elexonBmUnit),
ties AS (
    SELECT count(*) AS n FROM (
        SELECT d.elexonBmUnit FROM d JOIN newest w ON d.elexonBmUnit = w.elexonBmUnit AND d.ingested_at = w.newest
        GROUP BY d.elexonBmUnit HAVING count(*) > 1)
),
several AS (
    SELECT count(*) AS n FROM (
        SELECT lead_party_name FROM latest_units WHERE lead_party_name IS NOT NULL
        GROUP BY lead_party_name HAVING count(DISTINCT lead_party_id) > 1)
)
SELECT 'rows' AS check_name, CAST(count(*) AS BIGINT) AS failures FROM unit_register
UNION ALL SELECT 'null_unit_id', count(*) FILTER (WHERE elexonBmUnit IS NULL) FROM unit_register
UNION ALL SELECT 'exact_repeats', (SELECT count(*) FROM unit_register) - (SELECT count(*) FROM d)
UNION ALL SELECT 'stale_rows', count(*) FROM unit_register r JOIN newest w ON r.elexonBmUnit = w.elexonBmUnit WHERE r.ingested_at < w.newest
UNION ALL SELECT 'newest_ties', n FROM ties
UNION ALL SELECT 'null_party', count(*) FILTER (WHERE lead_party_name IS NULL) FROM latest_units
UNION ALL SELECT 'null_capacity', count(*) FILTER (WHERE generation_capacity IS NULL) FROM latest_units
UNION ALL SELECT 'zero_capacity', count(*) FILTER (WHERE generation_capacity = 0) FROM latest_units
UNION ALL SELECT 'names_with_several_ids', n FROM several
