"""Change feeds applied as Structured Streaming queries."""
