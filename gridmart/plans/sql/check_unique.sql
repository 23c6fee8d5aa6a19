, checks AS (
SELECT 'mart_operator_period' AS table_name, 'settlement_date,settlement_period,lead_party_name' AS column_names, CAST(count(*) AS BIGINT) AS duplicate_keys, CAST(COALESCE(sum(n), 0) AS BIGINT) AS duplicate_rows FROM (SELECT count(*) AS n FROM operator_period GROUP BY settlement_date, settlement_period, lead_party_name HAVING count(*) > 1)
UNION ALL
SELECT 'mart_fuel_mix' AS table_name, 'settlement_date,settlement_period,lead_party_name,fuel_type,fuel_output_mwh' AS column_names, CAST(count(*) AS BIGINT) AS duplicate_keys, CAST(COALESCE(sum(n), 0) AS BIGINT) AS duplicate_rows FROM (SELECT count(*) AS n FROM fuel_mix GROUP BY settlement_date, settlement_period, lead_party_name, fuel_type, fuel_output_mwh HAVING count(*) > 1)
UNION ALL
SELECT 'mart_national_period' AS table_name, 'settlement_date,settlement_period' AS column_names, CAST(count(*) AS BIGINT) AS duplicate_keys, CAST(COALESCE(sum(n), 0) AS BIGINT) AS duplicate_rows FROM (SELECT count(*) AS n FROM national_period GROUP BY settlement_date, settlement_period HAVING count(*) > 1)
UNION ALL
SELECT 'mart_operator_revenue' AS table_name, 'settlement_date,settlement_period,lead_party_name' AS column_names, CAST(count(*) AS BIGINT) AS duplicate_keys, CAST(COALESCE(sum(n), 0) AS BIGINT) AS duplicate_rows FROM (SELECT count(*) AS n FROM operator_revenue GROUP BY settlement_date, settlement_period, lead_party_name HAVING count(*) > 1)
UNION ALL
SELECT 'mart_operator_daily' AS table_name, 'settlement_date,lead_party_name' AS column_names, CAST(count(*) AS BIGINT) AS duplicate_keys, CAST(COALESCE(sum(n), 0) AS BIGINT) AS duplicate_rows FROM (SELECT count(*) AS n FROM operator_daily GROUP BY settlement_date, lead_party_name HAVING count(*) > 1)
)
SELECT * FROM checks
