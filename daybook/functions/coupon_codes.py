"""Rules for detecting "no coupon" values and naming coupon metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel label that the warehouse stores when there is no coupon code.
NO_COUPON = "No Coupon Code"

# A coupon's four metric keys are its code, verbatim, followed by these suffixes.
ACTIVE_SUFFIX = "_coupon_active_subscriptions"
TRIALS_SUFFIX = "_total_trials"
CONVERSIONS_SUFFIX = "_total_conversions"
RATE_SUFFIX = "_conversion_rate"


def code_or_label(column: str = "coupon_code") -> Column:
    return F.coalesce(F.col(column), F.lit(NO_COUPON))


def has_coupon(column: str = "coupon_code", label: str = NO_COUPON) -> Column:
    """Check that a code is neither null nor exactly ``label`` (warehouse rule). Never null."""
    return F.coalesce(F.col(column), F.lit(label)) != label


def matches_no_coupon_label(code: Column) -> Column:
    """Match the no-coupon label, ignoring case but not whitespace (message rule)."""
    return code.rlike(rf"(?i)\A{NO_COUPON}\z")


def normalize_code(column: str = "coupon_code") -> Column:
    """Trim and lowercase a code to remove variations from manual entry."""
    return F.lower(F.btrim(F.col(column), F.lit(" \t\r\n")))
