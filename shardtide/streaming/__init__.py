"""Long-running consumers and monitors."""
