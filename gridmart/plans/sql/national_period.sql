SELECT * FROM national_period
