-- The rows of fraud_voucher_scores, without the learned score.
SELECT addr, addr[1] BETWEEN 'A' AND 'H' AS held_out, fraud_label FROM issued_vouchers
