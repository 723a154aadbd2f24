-- The rows of payment_anomaly_scores, without the learned score and its reason.
SELECT id, sender, shop, round_time, hour(ts)::INTEGER AS hour, amount FROM purchases
