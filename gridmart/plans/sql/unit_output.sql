SELECT settlement_date, settlement_period, lead_party_name, lead_party_id, bm_unit,
       sum(quantity_mwh) AS unit_output_mwh, max(generation_capacity) AS unit_capacity_mw
FROM generating
GROUP BY settlement_date, settlement_period, lead_party_name, lead_party_id, bm_unit
