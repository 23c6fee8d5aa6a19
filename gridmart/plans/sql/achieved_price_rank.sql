SELECT * FROM (
    SELECT settlement_date, lead_party_name, lead_party_id, avg_price_achieved, daily_output_mwh,
           CAST(rank() OVER (PARTITION BY settlement_date ORDER BY avg_price_achieved DESC) AS INTEGER) AS rank
    FROM operator_daily WHERE avg_price_achieved IS NOT NULL)
WHERE rank <= 10
