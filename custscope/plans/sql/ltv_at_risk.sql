-- LTV and spend per churn tier.
{scored}
SELECT churn_risk_tier, CAST(count(*) AS BIGINT) AS customers, sum(estimated_ltv_inr) AS total_estimated_ltv,
       CAST(sum(monetary) AS DOUBLE) AS total_monetary_6mo, CAST(count(*) FILTER (WHERE rfm_segment = 'Champion') AS BIGINT) AS champions
FROM scored_tiers GROUP BY churn_risk_tier
