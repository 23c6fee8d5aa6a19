, days AS (
    SELECT settlement_date, sum(national_output_mwh) AS national_output_mwh,
           CAST(count(*) AS BIGINT) AS periods, min(hhi) AS min_hhi, avg(hhi) AS avg_hhi, max(hhi) AS max_hhi
    FROM national_period GROUP BY settlement_date
), valued AS (
    SELECT settlement_date, sum(total_output_mwh) AS valued_mwh, sum(estimated_revenue_gbp) AS value_gbp
    FROM operator_revenue GROUP BY settlement_date
)
SELECT d.*, v.valued_mwh, v.value_gbp,
       CASE WHEN v.valued_mwh > 0 THEN v.value_gbp / v.valued_mwh END AS weighted_price
FROM days d LEFT JOIN valued v ON d.settlement_date = v.settlement_date
