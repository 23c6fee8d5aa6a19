, fresh_keys AS (
    SELECT DISTINCT strftime(settlement_date, '%Y-%m-%d') AS settlement_date,
                    COALESCE(lead_party_name, 'None') AS lead_party_name
    FROM operator_daily
), stored_keys AS (
    SELECT DISTINCT COALESCE(settlement_date, 'None') AS settlement_date,
                    COALESCE(lead_party_name, 'None') AS lead_party_name
    FROM daily_history
)
SELECT COALESCE(f.settlement_date, s.settlement_date) AS settlement_date,
       COALESCE(f.lead_party_name, s.lead_party_name) AS lead_party_name,
       CASE WHEN s.settlement_date IS NULL THEN 'added'
            WHEN f.settlement_date IS NULL THEN 'kept'
            ELSE 'replaced' END AS status
FROM fresh_keys f
FULL OUTER JOIN stored_keys s
  ON f.settlement_date = s.settlement_date AND f.lead_party_name = s.lead_party_name
