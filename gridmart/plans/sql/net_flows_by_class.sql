, flows AS (
    SELECT *, COALESCE(fuel_type,
                       CASE WHEN lead_party_name ILIKE '%market coupling%'
                              OR lead_party_name ILIKE '%interconnector%'
                            THEN 'INTERCONNECTOR' ELSE 'TRADING/AGGREGATOR' END) AS fuel_class
    FROM attributed WHERE quantity_mwh IS NOT NULL
)
SELECT settlement_date, settlement_period, fuel_class,
       COALESCE(sum(CASE WHEN quantity_mwh > 0 THEN quantity_mwh END), 0.0) AS delivered_mwh,
       COALESCE(sum(CASE WHEN quantity_mwh < 0 THEN quantity_mwh END), 0.0) AS drawn_mwh,
       CAST(count(DISTINCT bm_unit) AS BIGINT) AS units
FROM flows GROUP BY settlement_date, settlement_period, fuel_class
