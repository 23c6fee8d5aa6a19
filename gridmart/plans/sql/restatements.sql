, versions AS (
    SELECT DISTINCT * FROM stg_readings
), ordered AS (
    SELECT settlement_date, settlement_period, bm_unit, ingested_at, quantity_mwh,
           lag(quantity_mwh) OVER w AS previous_mwh, lag(ingested_at) OVER w AS previous_at
    FROM versions
    WINDOW w AS (PARTITION BY settlement_date, settlement_period, bm_unit
                 ORDER BY ingested_at ASC, quantity_mwh ASC NULLS FIRST,
                          national_grid_bm_unit ASC NULLS FIRST, psr_type ASC NULLS FIRST,
                          half_hour_end_time ASC NULLS FIRST)
)
SELECT *, quantity_mwh - previous_mwh AS change_mwh
FROM ordered
WHERE previous_at IS NOT NULL AND quantity_mwh IS DISTINCT FROM previous_mwh
