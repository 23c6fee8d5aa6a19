, versions AS (
    SELECT DISTINCT * FROM stg_readings
), firsts AS (
    SELECT settlement_date, settlement_period, bm_unit, quantity_mwh FROM (
        SELECT *, row_number() OVER (PARTITION BY settlement_date, settlement_period, bm_unit
                                     ORDER BY ingested_at ASC, quantity_mwh DESC NULLS LAST,
                                              national_grid_bm_unit DESC NULLS LAST,
                                              psr_type DESC NULLS LAST,
                                              half_hour_end_time DESC NULLS LAST) AS rn
        FROM versions) WHERE rn = 1
), keys AS (
    SELECT settlement_date, settlement_period, bm_unit, count(DISTINCT ingested_at) AS stamps
    FROM versions GROUP BY settlement_date, settlement_period, bm_unit
)
SELECT k.settlement_date, CAST(count(*) AS BIGINT) AS keys,
       CAST(count(*) FILTER (WHERE k.stamps > 1) AS BIGINT) AS restated_keys,
       sum(f.quantity_mwh) AS first_mwh, sum(l.quantity_mwh) AS latest_mwh
FROM keys k
JOIN firsts f USING (settlement_date, settlement_period, bm_unit)
JOIN latest_readings l USING (settlement_date, settlement_period, bm_unit)
GROUP BY k.settlement_date
