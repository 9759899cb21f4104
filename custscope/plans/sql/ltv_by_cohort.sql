-- LTV and champions per cohort.
{scored}
SELECT CAST(date_trunc('month', h.signup_date) AS DATE) AS cohort_month, CAST(count(*) AS BIGINT) AS customers,
       sum(s.estimated_ltv_inr) AS total_estimated_ltv,
       CAST(sign(sum(s.estimated_ltv_inr)) * ((2 * abs(CAST(100 * sum(s.estimated_ltv_inr) AS BIGINT)) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 AS avg_estimated_ltv,
       CAST(count(*) FILTER (WHERE s.rfm_segment = 'Champion') AS BIGINT) AS champions
FROM crm_customers h JOIN scored_tiers s ON s.customer_id = h.customer_id
WHERE h.signup_date IS NOT NULL GROUP BY 1
