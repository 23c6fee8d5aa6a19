, daily AS (
    SELECT settlement_date, fuel_class, CAST(count(*) AS BIGINT) AS unit_periods,
           sum(quantity_mwh) AS output_mwh,
           COALESCE(sum(CASE WHEN generation_capacity > 0 THEN quantity_mwh END), 0.0) AS rated_output_mwh,
           COALESCE(sum(CASE WHEN generation_capacity > 0 THEN generation_capacity END), 0.0) AS capacity_mw_periods
    FROM classified GROUP BY settlement_date, fuel_class
)
SELECT *, CASE WHEN capacity_mw_periods > 0 THEN rated_output_mwh * 2 / capacity_mw_periods END AS load_factor
FROM daily
