"""Column expressions for arithmetic, timestamps, text parsing, window frames and tail probabilities."""
