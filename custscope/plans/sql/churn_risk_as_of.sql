-- Churn tiers as of 2025-06-30.
{scored as of DATE '2025-06-30'}
SELECT customer_id, recency_days, last_3mo_activity, prior_3mo_activity, activity_change_pct, churn_risk_tier FROM scored_tiers
