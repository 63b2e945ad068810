"""Coupon performance metrics and data quality audits."""
