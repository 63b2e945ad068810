"""Page views and feature clicks, by segment and over time."""
