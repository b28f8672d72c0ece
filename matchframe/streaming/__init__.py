"""Structured Streaming jobs over the result feed (file source, exactly-once batches)."""
