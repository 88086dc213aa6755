"""Column expressions for amounts, timestamps, payloads and row predicates."""
