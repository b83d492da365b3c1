"""Rule thresholds and windows in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime


@dataclass(frozen=True)
class RuleConfig:
    # Brute force: this many failed logons (4625) for one account within the window.
    brute_force_threshold: int = 5
    brute_force_window_s: int = 300
    # Business hours as [start, end) seconds after local midnight; outside is after hours.
    business_start_s: int = 8 * 3600
    business_end_s: int = 18 * 3600
    # Mass account change: creations and deletions by one actor on one host.
    mass_change_threshold: int = 3
    mass_change_window_s: int = 600
    # Repeated unlock: 4801 events by one account on one host.
    unlock_threshold: int = 3
    unlock_window_s: int = 300
    # Unusual RDP source: a pair at or below this share of the account's reconnections.
    rdp_max_share: float | None = None
    # Investigation window for new accounts; None means unbounded.
    window_start: datetime | None = None
    window_end: datetime | None = None
    # Width of the time buckets that split hot keys in burst rules.
    bucket_s: int = 3600
    # Accounts that may always receive special privileges.
    builtin_privileged: tuple[str, ...] = field(default=("system", "local service", "network service"))


DEFAULT = RuleConfig()
