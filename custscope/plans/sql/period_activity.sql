-- Churn-period row counts per hub customer.
{scored}
SELECT customer_id, recency_days, last_3mo_activity, prior_3mo_activity FROM scored_tiers
