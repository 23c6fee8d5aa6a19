SELECT * FROM stg_prices
