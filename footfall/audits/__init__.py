"""Data quality audits for invalid, missing or late raw rows, and for row loss and fan-out in the model's joins."""
