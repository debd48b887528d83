"""Structured Streaming jobs: topic to landing, landing to Bronze, and live tables updated from the topic."""
