, per_class AS (
    SELECT settlement_date, settlement_period, fuel_type, sum(fuel_output_mwh) AS fuel_output_mwh
    FROM fuel_mix GROUP BY settlement_date, settlement_period, fuel_type
)
SELECT settlement_date, settlement_period, fuel_type, fuel_output_mwh,
       fuel_output_mwh / sum(fuel_output_mwh) OVER (PARTITION BY settlement_date, settlement_period) AS share
FROM per_class
