SELECT id_customer, name_customer, username, customer_natural_key, birthdate, tier, benefits FROM dim_customers
