SELECT m.settlement_date, m.fuel_type, sum(m.fuel_output_mwh) AS output_mwh,
       sum(m.fuel_output_mwh * p.price_gbp_per_mwh) AS value_gbp,
       CASE WHEN sum(m.fuel_output_mwh) > 0
            THEN sum(m.fuel_output_mwh * p.price_gbp_per_mwh) / sum(m.fuel_output_mwh) END AS avg_price
FROM fuel_mix m
JOIN stg_prices p ON m.settlement_date = p.settlement_date AND m.settlement_period = p.settlement_period
GROUP BY m.settlement_date, m.fuel_type
