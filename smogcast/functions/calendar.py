"""Calendar features of a date: weekday (Monday 0), month, day of year, weekend, harmonics."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of the seasonal cycle in days for the yearly sine/cosine pair.
YEAR_DAYS = 365.25


def calendar_columns(date: Column) -> dict[str, Column]:
    """The six calendar features, integers first, then the yearly harmonics."""
    doy = F.dayofyear(date)
    angle = F.lit(2 * math.pi) * doy / F.lit(YEAR_DAYS)
    return {
        "day_of_week": F.weekday(date).cast("int"),
        "month": F.month(date).cast("int"),
        "day_of_year": doy.cast("int"),
        "is_weekend": F.when(F.weekday(date) >= 5, 1).otherwise(0).cast("int"),
        "day_of_year_sin": F.sin(angle),
        "day_of_year_cos": F.cos(angle),
    }
