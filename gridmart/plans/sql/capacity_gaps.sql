SELECT bm_unit, lead_party_name, generation_capacity, CAST(count(*) AS BIGINT) AS periods,
       sum(quantity_mwh) AS output_mwh
FROM generating
WHERE generation_capacity IS NULL OR generation_capacity <= 0
GROUP BY bm_unit, lead_party_name, generation_capacity
