"""Map projections from degrees to metres."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# GRS80 ellipsoid and UTM grid constants. Web Mercator uses the equatorial radius as its sphere radius.
EQUATORIAL_RADIUS_M = 6378137.0
FLATTENING = 1 / 298.257222101
UTM_SCALE = 0.9996
UTM_FALSE_EASTING_M = 500_000.0


def web_mercator(lon: Column, lat: Column) -> tuple[Column, Column]:
    """Project coordinates to Web Mercator (EPSG:3857) x and y."""
    return (
        F.radians(lon) * EQUATORIAL_RADIUS_M,
        F.asinh(F.tan(F.radians(lat))) * EQUATORIAL_RADIUS_M,
    )


def utm_north(lon: Column, lat: Column, zone: int) -> tuple[Column, Column]:
    """Project coordinates to easting and northing in a northern UTM zone.

    Uses the third-order Krüger series (see Karney, 2011), which is accurate to a millimetre well outside the zone.
    """
    n = FLATTENING / (2 - FLATTENING)
    eccentricity = 2 * math.sqrt(n) / (1 + n)
    metres_per_radian = (
        UTM_SCALE * EQUATORIAL_RADIUS_M / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
    )
    coefficients = (
        n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16,
        13 * n**2 / 48 - 3 * n**3 / 5,
        61 * n**3 / 240,
    )

    sin_lat = F.sin(F.radians(lat))
    delta_lon = F.radians(lon - (6 * zone - 183))
    tan_conformal = F.sinh(
        F.atanh(sin_lat) - F.atanh(sin_lat * eccentricity) * eccentricity
    )
    xi = F.atan2(tan_conformal, F.cos(delta_lon))
    eta = F.atanh(F.sin(delta_lon) / F.hypot(tan_conformal, 1.0))
    easting, northing = eta, xi
    for order, coefficient in enumerate(coefficients, start=1):
        easting += F.cos(xi * (2 * order)) * F.sinh(eta * (2 * order)) * coefficient
        northing += F.sin(xi * (2 * order)) * F.cosh(eta * (2 * order)) * coefficient
    return (
        easting * metres_per_radian + UTM_FALSE_EASTING_M,
        northing * metres_per_radian,
    )
