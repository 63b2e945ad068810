"""Operators for signups, subscription statuses and churn."""
