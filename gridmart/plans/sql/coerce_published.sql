SELECT COALESCE(settlement_date, 'None') AS settlement_date,
       COALESCE(lead_party_name, 'None') AS lead_party_name,
       COALESCE(lead_party_id, 'None') AS lead_party_id,
       TRY_CAST(trim(daily_output_mwh) AS DOUBLE) AS daily_output_mwh,
       TRY_CAST(trim(peak_active_units) AS DOUBLE) AS peak_active_units,
       TRY_CAST(trim(peak_capacity_mw) AS DOUBLE) AS peak_capacity_mw,
       TRY_CAST(trim(avg_load_factor) AS DOUBLE) AS avg_load_factor,
       TRY_CAST(trim(peak_load_factor) AS DOUBLE) AS peak_load_factor,
       TRY_CAST(trim(active_periods) AS DOUBLE) AS active_periods,
       TRY_CAST(trim(daily_revenue_gbp) AS DOUBLE) AS daily_revenue_gbp,
       TRY_CAST(trim(avg_price_achieved) AS DOUBLE) AS avg_price_achieved,
       COALESCE(is_physical_generator, 'None') AS is_physical_generator,
       TRY_CAST(trim(capacity_note) AS DOUBLE) AS capacity_note
FROM daily_history
