, daily_keys AS (
    SELECT strftime(settlement_date, '%Y-%m-%d') AS settlement_date, COALESCE(lead_party_name, 'None') AS lead_party_name
    FROM operator_daily
    UNION
    SELECT COALESCE(settlement_date, 'None'), COALESCE(lead_party_name, 'None') FROM daily_history
), mix_keys AS (
    SELECT strftime(settlement_date, '%Y-%m-%d') AS settlement_date, CAST(settlement_period AS DOUBLE) AS settlement_period,
           COALESCE(lead_party_name, 'None') AS lead_party_name, COALESCE(fuel_type, 'None') AS fuel_type
    FROM fuel_mix
    UNION
    SELECT COALESCE(settlement_date, 'None'), TRY_CAST(trim(settlement_period) AS DOUBLE),
           COALESCE(lead_party_name, 'None'), COALESCE(fuel_type, 'None')
    FROM fuel_mix_history
)
SELECT 'operator_daily' AS tab,
       (SELECT CAST(count(*) AS BIGINT) FROM daily_history) AS existing_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM operator_daily) AS fresh_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM daily_keys) AS merged_rows,
       (SELECT min(settlement_date) FROM daily_keys) AS first_date,
       (SELECT max(settlement_date) FROM daily_keys) AS last_date
UNION ALL
SELECT 'fuel_mix',
       (SELECT CAST(count(*) AS BIGINT) FROM fuel_mix_history),
       (SELECT CAST(count(*) AS BIGINT) FROM fuel_mix),
       (SELECT CAST(count(*) AS BIGINT) FROM mix_keys),
       (SELECT min(settlement_date) FROM mix_keys),
       (SELECT max(settlement_date) FROM mix_keys)
