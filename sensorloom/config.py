"""Business rules and their default values."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# Sentinel value that a temperature probe reports when it glitches.
GLITCH_TEMPERATURE = -9999.0

# Valid reading statuses and machine health grades.
READING_STATUSES = ("running", "idle", "calibrating", "error", "warning")
HEALTH_GRADES = ("healthy", "warning", "critical")

# Incident type that crews use to log a connectivity outage.
OUTAGE_INCIDENT_TYPE = "connectivity_loss"


@dataclass(frozen=True)
class AnomalyRules:
    """Anomaly thresholds, relative to the moving mean of the current and `preceding` readings."""

    preceding: int = 60
    temp_delta: float = 10.0
    vibration_ratio: float = 2.0


@dataclass(frozen=True)
class HealthThresholds:
    """Thresholds for hourly mean temperature (°C), mean vibration (mm/s) and availability (%)."""

    critical_temp: float = 85.0
    warning_temp: float = 75.0
    warning_vibration: float = 5.0
    min_availability: float = 80.0


@dataclass(frozen=True)
class RegistryDefaults:
    """Default dates for machines that appear only in the readings.

    `installed_by_model` maps model name substrings to install dates; the first match is used.
    """

    installed_by_model: tuple[tuple[str, date], ...] = (("X1", date(2024, 6, 15)),)
    installed_otherwise: date = date(2025, 1, 20)
    last_maintenance: date = date(2026, 1, 10)
