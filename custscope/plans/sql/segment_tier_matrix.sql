-- Customers per segment and tier.
{scored}
SELECT rfm_segment, churn_risk_tier, CAST(count(*) AS BIGINT) AS customers FROM scored_tiers GROUP BY 1, 2
