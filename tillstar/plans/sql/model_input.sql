SELECT * FROM complete_customers
