SELECT settlement_date, settlement_period, lead_party_name, lead_party_id, total_output_mw,
       running_capacity_mw, total_output_mw / running_capacity_mw AS ratio
FROM operator_period
WHERE running_capacity_mw > 0 AND total_output_mw / running_capacity_mw > 1.5
