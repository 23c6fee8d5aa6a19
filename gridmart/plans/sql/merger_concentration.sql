, named AS (
    SELECT settlement_date, settlement_period, lead_party_name AS name, sum(total_output_mwh) AS mwh
    FROM operator_period WHERE lead_party_name IS NOT NULL
    GROUP BY ALL
)
SELECT a.name AS operator_a, b.name AS operator_b, count(*) AS common_half_hours,
       sum(2 * a.mwh * b.mwh / (n.national_output_mwh * n.national_output_mwh)) / (SELECT count(*) FROM national_period) AS avg_increase,
       max(2 * a.mwh * b.mwh / (n.national_output_mwh * n.national_output_mwh)) AS max_increase
FROM national_period n
JOIN named a USING (settlement_date, settlement_period)
JOIN named b USING (settlement_date, settlement_period)
WHERE a.name < b.name
GROUP BY a.name, b.name
