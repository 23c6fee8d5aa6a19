SELECT settlement_date, lead_party_name, lead_party_id, daily_output_mwh, daily_revenue_gbp,
       avg_price_achieved
FROM operator_daily
