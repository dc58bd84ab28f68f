"""Coordinate and distance expressions, assuming a spherical Earth."""

import math

EARTH_RADIUS_KM = 6371


def has_coordinates(lat: str, lon: str) -> str:
    """Check that both coordinates are non-null and not the placeholder (0, 0)."""
    return (
        f"({lat} IS NOT NULL AND {lon} IS NOT NULL AND NOT ({lat} = 0 AND {lon} = 0))"
    )


def has_valid_coordinates(lat: str, lon: str) -> str:
    """Check that the coordinates pass ``has_coordinates`` and are within the valid latitude and longitude ranges."""
    return f"({has_coordinates(lat, lon)} AND abs({lat}) <= 90 AND abs({lon}) <= 180)"


def distance_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Compute the great-circle distance with the haversine formula, which stays accurate down to millimetres."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2) "
        f"+ cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    return f"(2 * {EARTH_RADIUS_KM} * asin(sqrt(least(1D, greatest(0D, {haversine})))))"


def to_unit_vector(lat: str, lon: str) -> dict[str, str]:
    """Convert coordinates to ``x``, ``y``, ``z`` on the unit sphere, avoiding edge cases at the poles and antimeridian."""
    return {
        "x": f"cos(radians({lat})) * cos(radians({lon}))",
        "y": f"cos(radians({lat})) * sin(radians({lon}))",
        "z": f"sin(radians({lat}))",
    }


def chord_length(arc_length_km: float) -> float:
    """Convert a great-circle distance in kilometres to the chord length on the unit sphere."""
    return 2 * math.sin(arc_length_km / EARTH_RADIUS_KM / 2)
