, fuel_day AS (
    SELECT settlement_date, lead_party_name, fuel_type, sum(fuel_output_mwh) AS mwh
    FROM fuel_mix WHERE lead_party_name IS NOT NULL
    GROUP BY settlement_date, lead_party_name, fuel_type
), main_fuel AS (
    SELECT settlement_date, lead_party_name, fuel_type FROM (
        SELECT *, row_number() OVER (PARTITION BY settlement_date, lead_party_name
                                     ORDER BY mwh DESC, fuel_type ASC) AS rn
        FROM fuel_day) WHERE rn = 1
), banded AS (
    SELECT f.fuel_type, d.daily_output_mwh,
           CASE WHEN d.avg_load_factor IS NULL THEN 'NULL'
                WHEN d.avg_load_factor < 0.25 THEN '<0.25'
                WHEN d.avg_load_factor < 0.5 THEN '0.25-0.5'
                WHEN d.avg_load_factor < 0.75 THEN '0.5-0.75'
                WHEN d.avg_load_factor < 1.0 THEN '0.75-1.0'
                ELSE '>=1.0' END AS band
    FROM operator_daily d
    JOIN main_fuel f ON d.settlement_date = f.settlement_date AND d.lead_party_name = f.lead_party_name
)
SELECT fuel_type, band, CAST(count(*) AS BIGINT) AS operator_days, sum(daily_output_mwh) AS output_mwh
FROM banded GROUP BY fuel_type, band
