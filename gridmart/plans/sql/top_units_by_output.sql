SELECT * FROM (
    SELECT settlement_date, bm_unit, lead_party_name, fuel_type, sum(quantity_mwh) AS output_mwh,
           CAST(rank() OVER (PARTITION BY settlement_date ORDER BY sum(quantity_mwh) DESC) AS INTEGER) AS rank
    FROM generating GROUP BY settlement_date, bm_unit, lead_party_name, fuel_type)
WHERE rank <= 10
