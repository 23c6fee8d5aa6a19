SELECT elexon_bm_unit, lead_party_name, fuel_type,
       COALESCE(fuel_type,
                CASE WHEN lead_party_name ILIKE '%market coupling%'
                       OR lead_party_name ILIKE '%interconnector%'
                     THEN 'INTERCONNECTOR' ELSE 'TRADING/AGGREGATOR' END) AS fuel_class
FROM latest_units
