"""Readers that load input tables with their declared schemas."""
