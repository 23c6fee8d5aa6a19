SELECT settlement_date, settlement_period, sum(total_output_mwh) AS national_output_mwh,
       CAST(count(DISTINCT lead_party_name) AS BIGINT) AS active_operators,
       CAST(count(*) AS BIGINT) AS operator_rows
FROM operator_period
GROUP BY settlement_date, settlement_period
