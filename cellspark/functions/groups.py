"""Named feature groups of the cycle table.

Each consumer keeps its own lists on purpose: cleaning, complexity features,
the models, the anomaly detectors, evaluation and profiling each group the
columns differently.
"""

from __future__ import annotations

KEYS = ["battery_id", "cycle"]

# Cleaning groups: which columns are interpolated, median-filled,
# forward/backward filled, fenced and scaled, in this order of rounds.
CLEANING_GROUPS = {
    "voltage": ["voltage_mean", "voltage_std", "voltage_max", "voltage_min", "voltage_range",
                "voltage_skew", "voltage_kurtosis", "voltage_efficiency", "voltage_stability"],
    "current": ["current_mean", "current_std", "current_integral",
                "terminal_current_mean", "terminal_current_std", "terminal_current_min",
                "terminal_current_max"],
    "temperature": ["temp_mean", "temp_max", "temp_rise", "temp_integral", "temp_std", "temp_stress",
                    "temperature_mean", "temperature_max", "temperature_std"],
    "efficiency": ["voltage_efficiency", "power_efficiency", "coulombic_efficiency"],
    "degradation": ["capacity_degradation", "SOH_degradation",
                    "capacity_degradation_rate", "SOH_degradation_rate"],
}

# Outlier fence multiplier per cleaning group (interquartile ranges).
FENCE_K = {"voltage": 3.0, "current": 3.0, "temperature": 3.0, "efficiency": 1.5, "degradation": 3.0}

# Moving averages that start NULL and are filled with the degradation group.
MOVING_AVERAGES = ["capacity_ma", "SOH_ma"]

# Columns never scaled: the keys and the targets.
REQUIRED_COLUMNS = ["cycle", "SOH", "capacity"]

# Complexity features: per-row entropy, RMS and mean inter-feature correlation.
COMPLEXITY_GROUPS = {
    "voltage": ["voltage_mean", "voltage_std", "voltage_max", "voltage_min", "voltage_stability",
                "voltage_efficiency"],
    "current": ["current_mean", "current_std", "current_integral"],
    "temperature": ["temp_mean", "temp_max", "temp_std", "temp_stress"],
    "power": ["power_efficiency", "avg_power", "max_power"],
    "degradation": ["capacity_degradation", "SOH_degradation", "capacity_degradation_rate",
                    "SOH_degradation_rate"],
}

# SOH regressor inputs, by group (25 features).
SOH_FEATURE_GROUPS = {
    "voltage": ["voltage_mean", "voltage_std", "voltage_max", "voltage_min", "voltage_range",
                "voltage_skew", "voltage_kurtosis", "voltage_efficiency", "voltage_stability"],
    "current": ["current_mean", "current_std", "current_integral"],
    "temperature": ["temp_mean", "temp_max", "temp_rise", "temp_integral", "temp_std", "temp_stress"],
    "power": ["energy_delivered", "power_efficiency", "avg_power", "max_power"],
    "degradation": ["capacity_retention", "capacity_degradation", "capacity_degradation_rate"],
}
SOH_FEATURES = [c for cols in SOH_FEATURE_GROUPS.values() for c in cols]

# Capacity regressor inputs, by group; duplicates removed. Only some exist in
# the cycle table, the rest are skipped when absent.
CAPACITY_FEATURE_GROUPS = {
    "primary": ["voltage_mean", "current_mean", "temp_mean", "voltage_efficiency", "current_integral"],
    "stability": ["voltage_stability", "voltage_rate_stability", "temp_stability", "power_stability"],
    "stress": ["temp_stress", "voltage_stress", "current_stress", "power_stress"],
    "degradation": ["SOH", "SOH_degradation_rate", "voltage_degradation", "temp_degradation"],
    "efficiency": ["power_efficiency", "coulombic_efficiency", "energy_efficiency"],
}
CAPACITY_FEATURES = list(dict.fromkeys(c for cols in CAPACITY_FEATURE_GROUPS.values() for c in cols))

# Anomaly detector groups and their vote weights.
ANOMALY_GROUPS = {
    "voltage": ["voltage_mean", "voltage_std", "voltage_stability", "voltage_efficiency", "voltage_range"],
    "thermal": ["temp_mean", "temp_max", "temp_stress", "temp_integral", "temp_std"],
    "efficiency": ["voltage_efficiency", "power_efficiency", "coulombic_efficiency"],
    "degradation": ["capacity_degradation", "SOH_degradation", "capacity_degradation_rate",
                    "SOH_degradation_rate"],
}
ANOMALY_WEIGHTS = {"voltage": 5, "thermal": 5, "efficiency": 3, "degradation": 4}
ANOMALY_FEATURES = list(dict.fromkeys(c for cols in ANOMALY_GROUPS.values() for c in cols))

# Features compared between anomalous and normal cycles.
SEPARATION_FEATURES = ["voltage_mean", "voltage_std", "voltage_stability", "voltage_efficiency",
                       "voltage_range", "temp_mean", "temp_max", "temp_stress", "temp_integral",
                       "temp_std", "power_efficiency", "coulombic_efficiency", "capacity_degradation",
                       "SOH_degradation", "capacity_degradation_rate", "SOH_degradation_rate"]

# Evaluation features correlated with residuals.
EVALUATION_FEATURES = ["voltage_mean", "voltage_std", "voltage_stability", "voltage_efficiency",
                       "current_mean", "current_std", "current_integral",
                       "temp_mean", "temp_max", "temp_stress",
                       "power_efficiency", "avg_power", "max_power",
                       "capacity_degradation", "SOH_degradation", "capacity_degradation_rate",
                       "SOH_degradation_rate"]

# Profile groups: case-insensitive substrings of column names, overlapping.
PROFILE_GROUPS = ["voltage", "current", "temp", "capacity", "soh", "efficiency", "power", "stress"]


def profile_groups_of(name: str) -> list[str]:
    low = name.lower()
    return [g for g in PROFILE_GROUPS if g in low]


def present(columns, wanted):
    """The wanted columns that exist, in wanted order."""
    have = set(columns)
    return [c for c in wanted if c in have]
