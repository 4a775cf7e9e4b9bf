"""Structured Streaming jobs: the speed layer, the topic archive and upserts."""
