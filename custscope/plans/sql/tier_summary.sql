-- Customers per churn tier and segment value.
{scored}
SELECT s.churn_risk_tier, h.segment AS attribute_value, CAST(count(*) AS BIGINT) AS customers,
       CAST(sum(count(*)) OVER (PARTITION BY s.churn_risk_tier) AS BIGINT) AS tier_customers
FROM scored_tiers s JOIN crm_customers h ON h.customer_id = s.customer_id
GROUP BY s.churn_risk_tier, h.segment
