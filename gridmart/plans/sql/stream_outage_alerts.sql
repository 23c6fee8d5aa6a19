, half_hours AS (
    SELECT *, row_number() OVER (ORDER BY settlement_date, settlement_period) AS step
    FROM (SELECT DISTINCT settlement_date, settlement_period FROM latest_readings
          WHERE settlement_date IS NOT NULL AND settlement_period IS NOT NULL)
), delivered AS (
    SELECT r.bm_unit, h.step FROM latest_readings r JOIN half_hours h USING (settlement_date, settlement_period)
    WHERE r.quantity_mwh > 0
), silent AS (
    -- Every half hour of every unit that has none of its own, with the unit's last delivery before it.
    SELECT u.bm_unit, h.step, (SELECT max(d.step) FROM delivered d WHERE d.bm_unit IS NOT DISTINCT FROM u.bm_unit AND d.step < h.step) AS since
    FROM (SELECT DISTINCT bm_unit FROM delivered) u CROSS JOIN half_hours h
    WHERE NOT EXISTS (SELECT 1 FROM delivered d WHERE d.bm_unit IS NOT DISTINCT FROM u.bm_unit AND d.step = h.step)
), series AS (
    SELECT bm_unit, since + 1 AS opening, max(step) AS closing, count(*) AS silent_half_hours
    FROM silent WHERE since IS NOT NULL GROUP BY bm_unit, since HAVING count(*) >= 24
)
SELECT s.bm_unit, h.settlement_date AS start_date, h.settlement_period AS start_period, s.silent_half_hours,
       s.closing = (SELECT max(step) FROM half_hours) AS ongoing
FROM series s JOIN half_hours h ON h.step = s.opening
