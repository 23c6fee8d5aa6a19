, shares AS (
    SELECT o.settlement_date, o.settlement_period, o.total_output_mwh / t.total AS share
    FROM operator_period o
    JOIN (SELECT settlement_date, settlement_period, sum(total_output_mwh) AS total
          FROM operator_period GROUP BY settlement_date, settlement_period) t
      ON o.settlement_date = t.settlement_date AND o.settlement_period = t.settlement_period
    WHERE t.total > 0
)
SELECT settlement_date, settlement_period, sum(share * share) AS hhi, CAST(count(*) AS BIGINT) AS firms
FROM shares GROUP BY settlement_date, settlement_period
