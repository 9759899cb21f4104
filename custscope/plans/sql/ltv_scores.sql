-- RFM quintiles, segment and estimated LTV per hub customer.
{scored}
SELECT customer_id, recency_days, frequency_months, monetary_6mo_inr, source_diversity, r_score, f_score, m_score, rfm_total, rfm_segment, estimated_ltv_inr FROM scored_tiers
