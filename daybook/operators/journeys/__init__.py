"""Subscriber journeys, built by joining subscribers to usage events on signup visitor ids."""
