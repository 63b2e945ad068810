"""Warehouse-specific configuration for the daily extract."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from daybook.functions.coupon_codes import NO_COUPON
from daybook.functions.statuses import STATUS_BY_MEASURE
from daybook.sources.schemas import SNAPSHOT_COUNTERS


@dataclass(frozen=True)
class ExtractSettings:
    """Warehouse-specific values and column names. Churn and signup metric keys are unaffected.

    Attributes:
        statuses: overrides for the default mapping from churn measure to status.
        no_coupon: the sentinel value that means "no coupon" in signups, in addition to null.
        counters: the snapshot columns to publish.
        sender_id: the ID this deployment uses when delivering payloads.
    """

    statuses: Mapping[str, str] = field(default_factory=dict)
    no_coupon: str = NO_COUPON
    counters: Sequence[str] = SNAPSHOT_COUNTERS
    sender_id: int = 1

    def __post_init__(self) -> None:
        if unknown_measures := sorted(self.statuses.keys() - STATUS_BY_MEASURE.keys()):
            raise ValueError(
                f"{unknown_measures} are not among the measures {list(STATUS_BY_MEASURE)}"
            )
        if len(set(self.status_of_measure.values())) < len(STATUS_BY_MEASURE):
            raise ValueError("each measure needs a status of its own")

    @property
    def status_of_measure(self) -> dict[str, str]:
        return {**STATUS_BY_MEASURE, **self.statuses}


DEFAULT_SETTINGS = ExtractSettings()
