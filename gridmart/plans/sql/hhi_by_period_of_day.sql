SELECT settlement_period, CAST(count(*) AS BIGINT) AS days, avg(hhi) AS avg_hhi,
       min(hhi) AS min_hhi, max(hhi) AS max_hhi, avg(active_operators) AS avg_active_operators
FROM national_period GROUP BY settlement_period
