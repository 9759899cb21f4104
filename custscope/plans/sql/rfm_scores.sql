-- Quintile scores per hub customer.
{scored}
SELECT customer_id, recency_days, frequency_months, CAST(monetary AS DOUBLE) AS monetary_6mo, source_diversity, r_score, f_score, m_score, rfm_total FROM scored_tiers
