-- Percent change between the churn periods.
{scored}
SELECT customer_id, recency_days, last_3mo_activity, prior_3mo_activity, activity_change_pct FROM scored_tiers
