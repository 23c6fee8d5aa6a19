, d AS (SELECT DISTINCT * FROM gen_readings),
per_key AS (
    SELECT settlementDate, settlementPeriod, bmUnit, count(*) AS versions, max(ingested_at) AS newest
    FROM d GROUP BY settlementDate, settlementPeriod, bmUnit
),
ties AS (
    SELECT count(*) AS n FROM (
        SELECT k.settlementDate, k.settlementPeriod, k.bmUnit
        FROM per_key k JOIN d
          ON k.settlementDate = d.settlementDate AND k.settlementPeriod = d.settlementPeriod
         AND k.bmUnit = d.bmUnit AND d.ingested_at = k.newest
        GROUP BY k.settlementDate, k.settlementPeriod, k.bmUnit HAVING count(*) > 1)
)
SELECT 'rows' AS check_name, CAST(count(*) AS BIGINT) AS failures FROM gen_readings
UNION ALL SELECT 'null_quantity', count(*) FILTER (WHERE quantity IS NULL) FROM gen_readings
UNION ALL SELECT 'bad_quantity', count(*) FILTER (WHERE quantity IS NOT NULL AND TRY_CAST(trim(quantity) AS DOUBLE) IS NULL) FROM gen_readings
UNION ALL SELECT 'period_out_of_range', count(*) FILTER (WHERE settlementPeriod NOT BETWEEN 1 AND 50) FROM gen_readings
UNION ALL SELECT 'exact_repeats', (SELECT count(*) FROM gen_readings) - (SELECT count(*) FROM d)
UNION ALL SELECT 'restated_keys', count(*) FILTER (WHERE versions > 1) FROM per_key
UNION ALL SELECT 'newest_ties', n FROM ties
UNION ALL SELECT 'unregistered_rows', count(*) FROM gen_readings g
    WHERE NOT EXISTS (SELECT 1 FROM latest_units u WHERE u.elexon_bm_unit = g.bmUnit)
