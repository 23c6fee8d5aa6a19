, fresh AS (
    SELECT strftime(settlement_date, '%Y-%m-%d') AS settlement_date, COALESCE(lead_party_name, 'None') AS lead_party_name,
           COALESCE(lead_party_id, 'None') AS lead_party_id, daily_output_mwh,
           CAST(peak_active_units AS DOUBLE) AS peak_active_units, peak_capacity_mw, avg_load_factor, peak_load_factor,
           CAST(active_periods AS DOUBLE) AS active_periods, daily_revenue_gbp, avg_price_achieved,
           CAST(is_physical_generator AS VARCHAR) AS is_physical_generator, 1 AS source, 0 AS position
    FROM operator_daily
), stored AS (
    SELECT settlement_date, lead_party_name, lead_party_id, TRY_CAST(daily_output_mwh AS DOUBLE),
           TRY_CAST(peak_active_units AS DOUBLE), TRY_CAST(peak_capacity_mw AS DOUBLE), TRY_CAST(avg_load_factor AS DOUBLE),
           TRY_CAST(peak_load_factor AS DOUBLE), TRY_CAST(active_periods AS DOUBLE), TRY_CAST(daily_revenue_gbp AS DOUBLE),
           TRY_CAST(avg_price_achieved AS DOUBLE), is_physical_generator, 0 AS source, row_number() OVER () AS position
    FROM daily_history
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY settlement_date, lead_party_name
        ORDER BY source DESC, CASE source WHEN 1 THEN lead_party_id END DESC, position DESC) AS place
    FROM (SELECT * FROM fresh UNION ALL SELECT * FROM stored)
)
SELECT settlement_date, lead_party_name, lead_party_id, daily_output_mwh, peak_active_units, peak_capacity_mw,
       avg_load_factor, peak_load_factor, active_periods, daily_revenue_gbp, avg_price_achieved, is_physical_generator,
       CASE WHEN source = 1 THEN 'current'
            WHEN settlement_date IN (SELECT strftime(settlement_date, '%Y-%m-%d') FROM stg_readings) THEN 'withdrawn'
            ELSE 'not_loaded' END AS status
FROM ranked WHERE place = 1
