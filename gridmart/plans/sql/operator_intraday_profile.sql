SELECT lead_party_name, lead_party_id, settlement_period, CAST(count(*) AS BIGINT) AS days,
       avg(total_output_mwh) AS avg_output_mwh, avg(load_factor) AS avg_load_factor
FROM operator_period GROUP BY lead_party_name, lead_party_id, settlement_period
