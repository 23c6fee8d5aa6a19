, slots AS (
    SELECT DISTINCT settlement_date, settlement_period FROM fuel_mix
), curves AS (
    SELECT c.fuel_type, s.settlement_date, s.settlement_period, COALESCE(sum(m.fuel_output_mwh), 0) AS output_mwh
    FROM slots s CROSS JOIN (SELECT DISTINCT fuel_type FROM fuel_mix) c
    LEFT JOIN fuel_mix m
      ON m.fuel_type = c.fuel_type AND m.settlement_date = s.settlement_date AND m.settlement_period = s.settlement_period
    GROUP BY ALL
    UNION ALL
    SELECT NULL, settlement_date, settlement_period, sum(fuel_output_mwh) FROM fuel_mix GROUP BY ALL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY fuel_type ORDER BY round(output_mwh, 6) DESC) AS at_least,
           count(*) OVER (PARTITION BY fuel_type) AS half_hours
    FROM curves
)
SELECT fuel_type, settlement_date, settlement_period, output_mwh, at_least AS half_hours_at_least,
       at_least / half_hours AS share_of_time
FROM counted
