, operators AS (
    SELECT lead_party_name, lead_party_id, min(settlement_date) AS first_date
    FROM operator_period GROUP BY ALL
), days AS (
    SELECT DISTINCT d.settlement_date, o.lead_party_name, o.lead_party_id
    FROM operators o JOIN operator_period d ON d.settlement_date >= o.first_date
)
SELECT d.settlement_date, d.lead_party_name, d.lead_party_id,
       COALESCE(sum(p.total_output_mwh) FILTER (WHERE p.settlement_date >= d.settlement_date - 6), 0) AS output_7d_mwh,
       COALESCE(sum(p.total_output_mwh), 0) AS output_28d_mwh,
       avg(p.load_factor) FILTER (WHERE p.settlement_date >= d.settlement_date - 6) AS load_factor_7d,
       avg(p.load_factor) AS load_factor_28d,
       count(DISTINCT p.settlement_date) FILTER (WHERE p.settlement_date >= d.settlement_date - 6) AS active_days_7d,
       count(DISTINCT p.settlement_date) AS active_days_28d
FROM days d
LEFT JOIN operator_period p
  ON p.lead_party_name IS NOT DISTINCT FROM d.lead_party_name
 AND p.lead_party_id IS NOT DISTINCT FROM d.lead_party_id
 AND p.settlement_date BETWEEN d.settlement_date - 27 AND d.settlement_date
GROUP BY d.settlement_date, d.lead_party_name, d.lead_party_id
