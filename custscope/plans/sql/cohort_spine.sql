-- Every cohort x offsets 0..12.
WITH c AS (SELECT DISTINCT CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month FROM crm_customers)
SELECT cohort_month, CAST(o.month_offset AS BIGINT) AS month_offset FROM c CROSS JOIN range(0, 13) AS o(month_offset)
