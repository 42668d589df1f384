"""Column expressions for sequence numbers, identifiers, payloads and timestamps."""
