, checks AS (
SELECT 'stg_mid' AS table_name, 'price_gbp_per_mwh' AS column_name, CAST(count(*) FILTER (WHERE price_gbp_per_mwh IS NULL) AS BIGINT) AS failing_rows FROM stg_prices
UNION ALL
SELECT 'mart_operator_period' AS table_name, 'lead_party_name' AS column_name, CAST(count(*) FILTER (WHERE lead_party_name IS NULL) AS BIGINT) AS failing_rows FROM operator_period
UNION ALL
SELECT 'mart_operator_period' AS table_name, 'settlement_date' AS column_name, CAST(count(*) FILTER (WHERE settlement_date IS NULL) AS BIGINT) AS failing_rows FROM operator_period
UNION ALL
SELECT 'mart_operator_period' AS table_name, 'settlement_period' AS column_name, CAST(count(*) FILTER (WHERE settlement_period IS NULL) AS BIGINT) AS failing_rows FROM operator_period
UNION ALL
SELECT 'mart_fuel_mix' AS table_name, 'settlement_date' AS column_name, CAST(count(*) FILTER (WHERE settlement_date IS NULL) AS BIGINT) AS failing_rows FROM fuel_mix
UNION ALL
SELECT 'mart_fuel_mix' AS table_name, 'settlement_period' AS column_name, CAST(count(*) FILTER (WHERE settlement_period IS NULL) AS BIGINT) AS failing_rows FROM fuel_mix
UNION ALL
SELECT 'mart_fuel_mix' AS table_name, 'lead_party_name' AS column_name, CAST(count(*) FILTER (WHERE lead_party_name IS NULL) AS BIGINT) AS failing_rows FROM fuel_mix
UNION ALL
SELECT 'mart_fuel_mix' AS table_name, 'fuel_type' AS column_name, CAST(count(*) FILTER (WHERE fuel_type IS NULL) AS BIGINT) AS failing_rows FROM fuel_mix
UNION ALL
SELECT 'mart_fuel_mix' AS table_name, 'fuel_output_mwh' AS column_name, CAST(count(*) FILTER (WHERE fuel_output_mwh IS NULL) AS BIGINT) AS failing_rows FROM fuel_mix
UNION ALL
SELECT 'mart_national_period' AS table_name, 'settlement_date' AS column_name, CAST(count(*) FILTER (WHERE settlement_date IS NULL) AS BIGINT) AS failing_rows FROM national_period
UNION ALL
SELECT 'mart_national_period' AS table_name, 'settlement_period' AS column_name, CAST(count(*) FILTER (WHERE settlement_period IS NULL) AS BIGINT) AS failing_rows FROM national_period
UNION ALL
SELECT 'mart_national_period' AS table_name, 'national_output_mwh' AS column_name, CAST(count(*) FILTER (WHERE national_output_mwh IS NULL) AS BIGINT) AS failing_rows FROM national_period
UNION ALL
SELECT 'mart_operator_revenue' AS table_name, 'lead_party_name' AS column_name, CAST(count(*) FILTER (WHERE lead_party_name IS NULL) AS BIGINT) AS failing_rows FROM operator_revenue
UNION ALL
SELECT 'mart_operator_revenue' AS table_name, 'price_gbp_per_mwh' AS column_name, CAST(count(*) FILTER (WHERE price_gbp_per_mwh IS NULL) AS BIGINT) AS failing_rows FROM operator_revenue
UNION ALL
SELECT 'mart_operator_revenue' AS table_name, 'estimated_revenue_gbp' AS column_name, CAST(count(*) FILTER (WHERE estimated_revenue_gbp IS NULL) AS BIGINT) AS failing_rows FROM operator_revenue
UNION ALL
SELECT 'mart_operator_daily' AS table_name, 'settlement_date' AS column_name, CAST(count(*) FILTER (WHERE settlement_date IS NULL) AS BIGINT) AS failing_rows FROM operator_daily
UNION ALL
SELECT 'mart_operator_daily' AS table_name, 'lead_party_name' AS column_name, CAST(count(*) FILTER (WHERE lead_party_name IS NULL) AS BIGINT) AS failing_rows FROM operator_daily
UNION ALL
SELECT 'mart_operator_daily' AS table_name, 'daily_output_mwh' AS column_name, CAST(count(*) FILTER (WHERE daily_output_mwh IS NULL) AS BIGINT) AS failing_rows FROM operator_daily
)
SELECT * FROM checks
