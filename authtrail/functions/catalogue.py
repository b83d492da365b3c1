"""The event catalogue and logon-type names as literal lookups.

Lookups are ``create_map`` literals: constant-folded, no join and no broadcast.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Windows Security event IDs tracked by the tool: (code, description, category).
EVENT_CATALOGUE = [
    (4624, "Successful logon", "Authentication"),
    (4625, "Failed logon attempt", "Authentication"),
    (4634, "Account logoff", "Session"),
    (4647, "User-initiated logoff", "Session"),
    (4648, "Logon with explicit credentials", "Suspicious"),
    (4672, "Special privileges assigned to new logon", "Privilege"),
    (4778, "Remote Desktop session reconnected", "RDP"),
    (4779, "Remote Desktop session disconnected", "RDP"),
    (4800, "Workstation locked", "Session"),
    (4801, "Workstation unlocked", "Session"),
    (4720, "User account created", "Account"),
    (4722, "User account enabled", "Account"),
    (4723, "Password change attempted", "Account"),
    (4724, "Password reset attempted", "Account"),
    (4725, "User account disabled", "Account"),
    (4726, "User account deleted", "Account"),
    (4728, "Member added to security-enabled global group", "Group"),
    (4732, "Member added to security-enabled local group", "Group"),
    (4740, "User account locked out", "Account"),
    (4767, "User account unlocked", "Account"),
]
CATALOGUE_CODES = [code for code, _, _ in EVENT_CATALOGUE]

# Windows logon types: (number, mechanism name). Type 8 sends the password in clear text.
LOGON_TYPES = [
    (2, "Interactive"),
    (3, "Network"),
    (4, "Batch"),
    (5, "Service"),
    (7, "Unlock"),
    (8, "NetworkCleartext"),
    (9, "NewCredentials"),
    (10, "RemoteInteractive"),
    (11, "CachedInteractive"),
    (12, "CachedRemoteInteractive"),
    (13, "CachedUnlock"),
]
HIGH_RISK_LOGON_TYPES = [8]

# Event IDs of the session life cycle.
LOGON = 4624
FAILED_LOGON = 4625
LOGOFFS = [4634, 4647]

UNKNOWN = "Unknown"


def _lookup(pairs, key: Column) -> Column:
    table = F.create_map(*[F.lit(x) for x in chain.from_iterable(pairs)])
    return F.try_element_at(table, key)


def _labelled(pairs, key: Column) -> Column:
    """Known value, 'Unknown' for an unlisted key, null for a null key."""
    return F.when(key.isNotNull(), F.coalesce(_lookup(pairs, key), F.lit(UNKNOWN)))


def event_description(code: Column | str = "event_code") -> Column:
    key = F.col(code) if isinstance(code, str) else code
    return _labelled([(c, d) for c, d, _ in EVENT_CATALOGUE], key)


def event_category(code: Column | str = "event_code") -> Column:
    key = F.col(code) if isinstance(code, str) else code
    return _labelled([(c, g) for c, _, g in EVENT_CATALOGUE], key)


def logon_type_name(kind: Column | str = "logon_type") -> Column:
    key = F.col(kind) if isinstance(kind, str) else kind
    return _labelled(LOGON_TYPES, key)


def is_high_risk(kind: Column | str = "logon_type") -> Column:
    key = F.col(kind) if isinstance(kind, str) else kind
    return F.when(key.isNotNull(), key.isin(*HIGH_RISK_LOGON_TYPES))
