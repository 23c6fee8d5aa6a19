, checks AS (
SELECT 'stg_mid' AS table_name, 'price_gbp_per_mwh' AS column_name, CAST(-200.0 AS DOUBLE) AS min_value, CAST(5000.0 AS DOUBLE) AS max_value, CAST(count(*) FILTER (WHERE price_gbp_per_mwh < -200.0 OR price_gbp_per_mwh > 5000.0) AS BIGINT) AS failing_rows FROM stg_prices
UNION ALL
SELECT 'mart_operator_period' AS table_name, 'load_factor' AS column_name, CAST(0.0 AS DOUBLE) AS min_value, CAST(1.5 AS DOUBLE) AS max_value, CAST(count(*) FILTER (WHERE load_factor < 0.0 OR load_factor > 1.5) AS BIGINT) AS failing_rows FROM operator_period
UNION ALL
SELECT 'mart_national_period' AS table_name, 'hhi' AS column_name, CAST(0.0 AS DOUBLE) AS min_value, CAST(1.0 AS DOUBLE) AS max_value, CAST(count(*) FILTER (WHERE hhi < 0.0 OR hhi > 1.0) AS BIGINT) AS failing_rows FROM national_period
UNION ALL
SELECT 'mart_operator_daily' AS table_name, 'active_periods' AS column_name, CAST(1.0 AS DOUBLE) AS min_value, CAST(50.0 AS DOUBLE) AS max_value, CAST(count(*) FILTER (WHERE active_periods < 1.0 OR active_periods > 50.0) AS BIGINT) AS failing_rows FROM operator_daily
)
SELECT * FROM checks
