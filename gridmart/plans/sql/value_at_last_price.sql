, slots AS (
    SELECT settlement_date, settlement_period, row_number() OVER (ORDER BY settlement_date, settlement_period) AS step
    FROM (SELECT settlement_date, settlement_period FROM latest_readings
          UNION SELECT settlement_date, settlement_period FROM stg_prices)
), own_prices AS (
    SELECT s.settlement_date, s.settlement_period, s.step, avg(p.price_gbp_per_mwh) AS price
    FROM slots s JOIN stg_prices p
      ON s.settlement_date = p.settlement_date AND s.settlement_period = p.settlement_period
    GROUP BY ALL
    HAVING avg(p.price_gbp_per_mwh) IS NOT NULL
), known AS (
    SELECT s.settlement_date, s.settlement_period, s.step - p.step AS age, p.price,
           row_number() OVER (PARTITION BY s.step ORDER BY p.step DESC) AS place
    FROM slots s JOIN own_prices p
      ON p.step BETWEEN s.step - 4 AND s.step AND p.settlement_date >= s.settlement_date - 1
)
SELECT o.settlement_date, o.settlement_period, o.lead_party_name, o.lead_party_id, o.total_output_mwh,
       k.price AS price_gbp_per_mwh, CAST(k.age AS INTEGER) AS price_age,
       o.total_output_mwh * k.price AS estimated_revenue_gbp
FROM operator_period o
LEFT JOIN known k
  ON k.place = 1 AND o.settlement_date = k.settlement_date AND o.settlement_period = k.settlement_period
