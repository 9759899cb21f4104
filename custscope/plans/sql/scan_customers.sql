-- Every delivered row of crm_customers, as stored.
SELECT * FROM crm_customers
