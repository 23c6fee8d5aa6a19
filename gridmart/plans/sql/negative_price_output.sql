SELECT p.settlement_date, p.settlement_period, p.price_gbp_per_mwh,
       COALESCE(n.national_output_mwh, 0.0) AS national_output_mwh,
       COALESCE(n.national_output_mwh, 0.0) * p.price_gbp_per_mwh AS value_gbp,
       CAST(COALESCE(n.active_operators, 0) AS BIGINT) AS operators
FROM stg_prices p
LEFT JOIN national_period n
  ON p.settlement_date = n.settlement_date AND p.settlement_period = n.settlement_period
WHERE p.price_gbp_per_mwh < 0
