"""Structured Streaming jobs and the keyed-table merge they share."""
