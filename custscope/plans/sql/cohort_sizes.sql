-- Hub customers per cohort, null cohort included.
WITH c AS (SELECT CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month FROM crm_customers)
SELECT cohort_month, CAST(count(*) AS BIGINT) AS cohort_size FROM c GROUP BY cohort_month
