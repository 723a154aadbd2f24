"""Models trained on ledger data. Scores are deterministic for a given input."""
