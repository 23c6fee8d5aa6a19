SELECT COALESCE(settlement_date, 'None') AS settlement_date,
       TRY_CAST(trim(settlement_period) AS DOUBLE) AS settlement_period,
       COALESCE(lead_party_name, 'None') AS lead_party_name,
       COALESCE(fuel_type, 'None') AS fuel_type,
       TRY_CAST(trim(fuel_output_mwh) AS DOUBLE) AS fuel_output_mwh,
       TRY_CAST(trim(active_units) AS DOUBLE) AS active_units
FROM fuel_mix_history
