SELECT bm_unit, CAST(count(*) AS BIGINT) AS readings,
       COALESCE(sum(CASE WHEN quantity_mwh > 0 THEN quantity_mwh END), 0.0) AS positive_mwh,
       min(settlement_date) AS first_date, max(settlement_date) AS last_date
FROM latest_readings r
WHERE NOT EXISTS (SELECT 1 FROM latest_units u WHERE u.elexon_bm_unit = r.bm_unit)
GROUP BY bm_unit
