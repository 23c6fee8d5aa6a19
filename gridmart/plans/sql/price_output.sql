SELECT o.settlement_date, o.settlement_period, o.lead_party_name, o.lead_party_id,
       o.total_output_mwh, CAST(count(p.settlement_date) AS BIGINT) AS price_rows,
       avg(p.price_gbp_per_mwh) AS price_gbp_per_mwh
FROM operator_period o
LEFT JOIN stg_prices p
  ON o.settlement_date = p.settlement_date AND o.settlement_period = p.settlement_period
GROUP BY o.settlement_date, o.settlement_period, o.lead_party_name, o.lead_party_id, o.total_output_mwh
