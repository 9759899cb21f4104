-- RFM segment per hub customer.
{scored}
SELECT customer_id, r_score, f_score, m_score, rfm_total, rfm_segment FROM scored_tiers
