"""Unit conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KELVIN_OFFSET = 273.15


def kelvin_to_celsius(kelvin: Column | str, scale: int = 2) -> Column:
    """Kelvin -> Celsius: the double-precision difference, rounded half away
    from zero (Spark's ``round``, not banker's rounding)."""
    k = F.col(kelvin) if isinstance(kelvin, str) else kelvin
    return F.round(k - F.lit(KELVIN_OFFSET), scale)
