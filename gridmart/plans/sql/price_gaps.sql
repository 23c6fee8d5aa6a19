SELECT n.settlement_date, n.settlement_period, n.national_output_mwh, n.active_operators AS operators
FROM national_period n
WHERE NOT EXISTS (SELECT 1 FROM stg_prices p
                  WHERE p.settlement_date = n.settlement_date AND p.settlement_period = n.settlement_period)
