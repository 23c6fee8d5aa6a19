, firms AS (
    SELECT settlement_date, settlement_period, CAST(count(*) AS BIGINT) AS firms FROM operator_period GROUP BY 1, 2
)
SELECT n.settlement_date, n.settlement_period, n.hhi, f.firms, 1.0 / f.firms AS lower,
       (1.0 / f.firms - 1e-12 <= n.hhi AND n.hhi <= 1 + 1e-12) AS ok
FROM national_period n JOIN firms f USING (settlement_date, settlement_period)
