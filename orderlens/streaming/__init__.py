"""Structured Streaming jobs: they read landed files as a stream, keep state across
micro-batches in the checkpoint, and write each batch idempotently by batch id."""
