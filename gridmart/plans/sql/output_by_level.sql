SELECT CASE grouping(settlement_date, fuel_class, lead_party_name)
           WHEN 7 THEN 'total' WHEN 3 THEN 'date' WHEN 5 THEN 'fuel' WHEN 6 THEN 'operator'
           WHEN 1 THEN 'date+fuel' WHEN 2 THEN 'date+operator' WHEN 4 THEN 'fuel+operator'
           ELSE 'date+fuel+operator' END AS level,
       settlement_date, fuel_class AS fuel_type, lead_party_name,
       sum(quantity_mwh) AS output_mwh,
       count(DISTINCT bm_unit) AS active_units,
       count(DISTINCT (settlement_date, settlement_period)) AS half_hours
FROM classified
GROUP BY CUBE (settlement_date, fuel_class, lead_party_name)
HAVING count(*) > 0
