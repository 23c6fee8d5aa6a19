SELECT * FROM daily_rollup
