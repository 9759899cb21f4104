-- Signup-month cohort per hub customer.
WITH hub AS (SELECT * FROM crm_customers)
SELECT customer_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month FROM hub
