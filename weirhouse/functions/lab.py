"""Non-detect handling and unit normalization for laboratory results."""

from weirhouse.functions.sql import literal_list

# Accepted spellings of milligrams and micrograms per litre.
MILLIGRAM_UNITS = ("mg/L", "mg/l")
MICROGRAM_UNITS = ("ug/L", "µg/L")


def is_nd_marker(result: str) -> str:
    """Check whether the result is ``ND`` (case-insensitive), in which case the amount comes from the reporting limit."""
    return f"(trim({result}) IN ('ND', 'Nd', 'nD', 'nd'))"


def is_non_detect(result: str) -> str:
    """Check whether the result is below the detection limit, e.g. ``ND`` or ``<0.1``."""
    return f"(startswith(ltrim({result}), '<') OR {is_nd_marker(result)})"


def is_mass_per_litre(units: str) -> str:
    """Check whether the units can be converted to mg/L."""
    return f"({units} IN ({literal_list(MILLIGRAM_UNITS + MICROGRAM_UNITS)}))"


def normalize_amount(amount: str, units: str) -> str:
    """Convert micrograms to milligrams, leaving amounts in other units unchanged."""
    return f"({amount}) / CASE WHEN {units} IN ({literal_list(MICROGRAM_UNITS)}) THEN 1000 ELSE 1 END"


def normalize_units(units: str) -> str:
    """Return the units of the value produced by ``normalize_amount``."""
    return f"CASE WHEN {is_mass_per_litre(units)} THEN 'mg/L' ELSE {units} END"
