"""Rate targets, anomaly thresholds and anomaly classification labels."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    """Targets and anomaly thresholds, in percentage points.

    A target is met at or above its value. A rate is flagged as anomalous when it is strictly above
    ``rate_ceiling`` or changes by strictly more than ``swing_limit``.
    """

    recycling_target: float = 85.0
    recovery_target: float = 95.0
    rate_ceiling: float = 100.0
    swing_limit: float = 15.0


DEFAULT_POLICY = Policy()

RATES = ("recycling_rate", "recovery_rate")

# The two anomaly tiers in Gold, and the note attached to undiagnosed anomalies.
DOCUMENTED = "documented"
UNDIAGNOSED = "flagged_undiagnosed"
UNDIAGNOSED_NOTE = "Rate exceeds 100% or shows a large year-over-year swing; not independently investigated."
