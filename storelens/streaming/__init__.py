"""Structured Streaming jobs over the export, and the idempotent table merge they share."""
