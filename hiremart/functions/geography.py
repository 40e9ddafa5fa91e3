"""Great-circle distance expressions."""

from __future__ import annotations

EARTH_RADIUS_KM = 6371


def haversine_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return SQL for the haversine distance in km. Coordinates are SQL expressions in degrees."""
    lat_term = f"pow(sin(radians({lat1} - {lat2}) / 2), 2)"
    lon_term = f"pow(sin(radians({lon1} - {lon2}) / 2), 2)"
    cos_lat_product = f"cos(radians({lat1})) * cos(radians({lat2}))"
    half_chord = f"sqrt({lat_term} + {cos_lat_product} * {lon_term})"
    return f"2 * {EARTH_RADIUS_KM} * asin(least({half_chord}, 1))"
