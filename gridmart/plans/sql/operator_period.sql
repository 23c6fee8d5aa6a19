SELECT * FROM operator_period
