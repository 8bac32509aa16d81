"""PM2.5 to Air Quality Index conversion as one native CASE expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# US EPA PM2.5 breakpoints (24-hour, µg/m³) and their AQI ranges:
# (c_low, c_high, i_low, i_high), closed at both ends.
PM25_BANDS = [
    (0.0, 12.0, 0, 50),
    (12.1, 35.4, 51, 100),
    (35.5, 55.4, 101, 150),
    (55.5, 150.4, 151, 200),
    (150.5, 250.4, 201, 300),
    (250.5, 350.4, 301, 400),
    (350.5, 500.4, 401, 500),
]

# AQI given to any value that no band covers: between bands, negative or above 500.4.
OUT_OF_BAND_AQI = 500.0


def nan_to_null(c: Column) -> Column:
    """NaN becomes SQL NULL, so that averages skip it the way missing values are skipped."""
    return F.nanvl(c, F.lit(None).cast("double"))


def pm25_to_aqi(pm25: Column) -> Column:
    """Linear interpolation inside the band holding the value, unrounded.

    Missing or NaN stays missing; a value outside every band maps to 500.
    """
    x = nan_to_null(pm25.cast("double"))
    expr = F.when(x.isNull(), F.lit(None).cast("double"))
    for c_low, c_high, i_low, i_high in PM25_BANDS:
        slope = (i_high - i_low) / (c_high - c_low)
        expr = expr.when(
            (x >= F.lit(c_low)) & (x <= F.lit(c_high)),
            F.lit(slope) * (x - F.lit(c_low)) + F.lit(float(i_low)),
        )
    return expr.otherwise(F.lit(OUT_OF_BAND_AQI))


def truncate_pm25(pm25: Column) -> Column:
    """Cut PM2.5 to one decimal of its shortest decimal text and null negatives.

    Casting a double to decimal goes through its shortest decimal text, so
    12.3 stays 12.3 where ``floor(x * 10) / 10`` in binary floating point
    would give 12.2. NaN counts as missing.
    """
    x = nan_to_null(pm25.cast("double"))
    cut = (F.floor(x.cast("decimal(24,8)") * F.lit(10)) / F.lit(10)).cast("double")
    return F.when(x < 0, F.lit(None).cast("double")).otherwise(cut)
