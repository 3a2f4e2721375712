"""How a probability of late delivery, ``p_late``, becomes a decision, and what errors cost."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

DEFAULT_CUTOFF = Decimal("0.50")
RECOMMENDED_CUTOFF = Decimal("0.30")
MODERATE_RISK = Decimal("0.40")
HIGH_RISK = Decimal("0.70")

IS_PROBABILITY = "(p_late BETWEEN 0 AND 1)"


@dataclass(frozen=True)
class ErrorCosts:
    """The assumed cost of expediting a line needlessly, and of missing a late delivery."""

    false_alarm: int = 25
    missed_late: int = 150

    def total(self) -> str:
        """Return SQL for the total misclassification cost, given the count columns ``fp`` and ``fn``."""
        return f"({self.false_alarm} * fp + {self.missed_late} * fn)"


DEFAULT_COSTS = ErrorCosts()


def meets_cutoff(cutoff: Decimal) -> str:
    """Return a SQL predicate that checks whether ``p_late`` is at or above ``cutoff``."""
    return f"(p_late >= {cutoff}D)"


def predicted_outcome(cutoff: Decimal = DEFAULT_CUTOFF) -> str:
    """Return SQL for the predicted label; null unless ``p_late`` is in [0, 1]."""
    return f"CASE WHEN {IS_PROBABILITY} THEN if({meets_cutoff(cutoff)}, 'LATE', 'ON-TIME') END"


def risk_band(moderate: Decimal = MODERATE_RISK, high: Decimal = HIGH_RISK) -> str:
    """Return SQL for the operational risk band (low, moderate or high); null unless ``p_late`` is in [0, 1]."""
    band = f"CASE WHEN {meets_cutoff(high)} THEN 'high' WHEN {meets_cutoff(moderate)} THEN 'moderate' ELSE 'low' END"
    return f"CASE WHEN {IS_PROBABILITY} THEN {band} END"
