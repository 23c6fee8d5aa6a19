SELECT * FROM operator_revenue
