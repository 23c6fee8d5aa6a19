, m1 AS (SELECT settlement_date, settlement_period, sum(total_output_mwh) AS v FROM operator_period GROUP BY 1, 2),
m2 AS (SELECT settlement_date, settlement_period, sum(fuel_output_mwh) AS v FROM fuel_mix GROUP BY 1, 2),
m3 AS (SELECT settlement_date, settlement_period, national_output_mwh AS v FROM national_period),
k AS (SELECT settlement_date, settlement_period FROM m1 UNION SELECT settlement_date, settlement_period FROM m2
      UNION SELECT settlement_date, settlement_period FROM m3)
SELECT k.settlement_date, k.settlement_period, m1.v AS m1_mwh, m2.v AS m2_mwh, m3.v AS m3_mwh,
       COALESCE(m1.v IS NOT NULL AND m2.v IS NOT NULL AND m3.v IS NOT NULL
                AND abs(m1.v - m2.v) <= abs(m3.v) * 1e-9 AND abs(m1.v - m3.v) <= abs(m3.v) * 1e-9
                AND abs(m2.v - m3.v) <= abs(m3.v) * 1e-9, false) AS consistent
FROM k
LEFT JOIN m1 USING (settlement_date, settlement_period)
LEFT JOIN m2 USING (settlement_date, settlement_period)
LEFT JOIN m3 USING (settlement_date, settlement_period)
