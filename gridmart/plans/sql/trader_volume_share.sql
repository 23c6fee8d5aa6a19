SELECT settlement_date, sum(quantity_mwh) AS total_mwh,
       COALESCE(sum(CASE WHEN fuel_type IS NULL THEN quantity_mwh END), 0.0) AS no_fuel_mwh,
       COALESCE(sum(CASE WHEN fuel_class = 'TRADING/AGGREGATOR' THEN quantity_mwh END), 0.0) AS trading_mwh,
       COALESCE(sum(CASE WHEN fuel_type IS NULL THEN quantity_mwh END), 0.0) / sum(quantity_mwh) AS no_fuel_share
FROM classified GROUP BY settlement_date
