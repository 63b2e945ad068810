"""Job registry: all public functions whose first parameters are ``spark`` and ``source``."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from daybook.plans import (
    coupons,
    journeys,
    loading,
    messages,
    predictions,
    privacy,
    report,
    subscriptions,
    usage,
)
from daybook.streaming import outbox as live_outbox
from daybook.streaming import subscriptions as live_subscriptions
from daybook.streaming import usage as live_usage

_MODULES = (
    report,
    loading,
    messages,
    subscriptions,
    coupons,
    usage,
    journeys,
    predictions,
    privacy,
    live_subscriptions,
    live_usage,
    live_outbox,
)


def parameters(job: Callable[..., DataFrame]) -> list[str]:
    return list(inspect.signature(job).parameters)


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_") and parameters(function)[:2] == ["spark", "source"]
}
