-- Most valuable customers in the two highest tiers.
{scored}
SELECT rank, customer_id, churn_risk_tier, rfm_segment, estimated_ltv_inr, recency_days FROM (
    SELECT *, CAST(row_number() OVER (ORDER BY estimated_ltv_inr DESC, customer_id) AS BIGINT) AS rank
    FROM scored_tiers WHERE churn_risk_tier IN ('CRITICAL', 'AT_RISK')) WHERE rank <= 100 ORDER BY rank
