"""Thresholds and fixed texts of the detection rule, in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class DetectionRules:
    """The high-amount rule.

    All comparisons are strict and on decimals: an amount of exactly
    ``threshold`` raises nothing, exactly ``high`` is Moderate and exactly
    ``critical`` is High.
    """

    threshold: Decimal = Decimal("4000")
    high: Decimal = Decimal("6000")
    critical: Decimal = Decimal("8000")
    # Reason written when a transaction is flagged as it arrives.
    ingest_reason: str = "High amount"
    # Reason written when a detection run flags a pending transaction.
    detection_reason: str = "Flagged due to high transaction amount"
    # Description and reason for transactions at two locations within an hour.
    elsewhere: str = "Location mismatch"
    large_elsewhere: str = "High amount + flagged location"


DEFAULT_RULES = DetectionRules()

# Severity labels, lowest first; also the fixed order of the severity chart.
SEVERITIES = ("Moderate", "High", "Critical")

# Risk-level labels of the customer risk report.
RISK_LEVELS = ("Low Risk", "Medium Risk", "High Risk")
