"""JSON exchanged between jobs: metric payloads, chat messages and usage-service calls."""
