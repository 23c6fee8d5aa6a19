SELECT settlement_date, settlement_period, interconnector_id,
       COALESCE(sum(CASE WHEN quantity_mwh > 0 THEN quantity_mwh END), 0.0) AS import_mwh,
       COALESCE(sum(CASE WHEN quantity_mwh < 0 THEN -quantity_mwh END), 0.0) AS export_mwh,
       sum(quantity_mwh) AS net_mwh,
       CAST(count(*) AS BIGINT) AS units
FROM attributed
WHERE interconnector_id IS NOT NULL AND quantity_mwh IS NOT NULL
GROUP BY settlement_date, settlement_period, interconnector_id
