"""Idempotent sinks that make reruns and restarts safe."""
