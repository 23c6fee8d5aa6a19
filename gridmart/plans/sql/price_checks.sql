, slots AS (
    SELECT settlement_date, settlement_period, count(*) AS n FROM stg_prices GROUP BY settlement_date, settlement_period
), per_date AS (
    SELECT settlement_date, max(settlement_period) AS last_period,
           count(*) FILTER (WHERE settlement_period >= 1) AS present
    FROM slots GROUP BY settlement_date
)
SELECT 'live_rows' AS check_name, CAST(count(*) AS BIGINT) AS failures FROM stg_prices
UNION ALL SELECT 'repeated_slots', count(*) FILTER (WHERE n > 1) FROM slots
UNION ALL SELECT 'out_of_range', count(*) FILTER (WHERE price_gbp_per_mwh < -200 OR price_gbp_per_mwh > 5000) FROM stg_prices
UNION ALL SELECT 'null_price', count(*) FILTER (WHERE price_gbp_per_mwh IS NULL) FROM stg_prices
UNION ALL SELECT 'retired_nonzero', count(*) FILTER (WHERE TRY_CAST(price AS DOUBLE) <> 0) FROM market_prices WHERE dataProvider = 'N2EXMIDP'
UNION ALL SELECT 'missing_slots', COALESCE(sum(greatest(last_period - present, 0)), 0) FROM per_date
