, op_keys AS (
    SELECT settlement_date, settlement_period, lead_party_name, CAST(count(*) AS BIGINT) AS rows,
           CAST(count(DISTINCT lead_party_id) AS BIGINT) AS ids
    FROM operator_period GROUP BY settlement_date, settlement_period, lead_party_name
), rev_keys AS (
    SELECT settlement_date, settlement_period, lead_party_name, CAST(count(*) AS BIGINT) AS rows
    FROM operator_revenue GROUP BY settlement_date, settlement_period, lead_party_name
    HAVING count(*) > 1
)
SELECT 'mart_operator_period' AS table_name, * FROM op_keys WHERE rows > 1
UNION ALL
SELECT 'mart_operator_revenue', r.settlement_date, r.settlement_period, r.lead_party_name, r.rows,
       CAST(COALESCE(o.ids, 0) AS BIGINT)
FROM rev_keys r
LEFT JOIN op_keys o
  ON r.settlement_date = o.settlement_date AND r.settlement_period = o.settlement_period
 AND r.lead_party_name IS NOT DISTINCT FROM o.lead_party_name
