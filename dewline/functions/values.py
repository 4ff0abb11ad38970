"""Checks, bins and bands for measured values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from dewline.functions.intervals import TARGET_BUCKETS

# Values from this size on are corrupt rather than measured, and their bins would not fit an int.
FINITE_LIMIT = 1e9

# Colour bands of the gauges. Nothing covers 35 to 40.
GAUGE_BANDS = ((0, 10), (10, 20), (20, 30), (30, 35), (40, 100))

# The Magnus formula over water: its two constants, and the temperatures for which they hold.
_MAGNUS_SLOPE, _MAGNUS_DEGREES = 17.62, 243.12
_MAGNUS_RANGE = (-45, 60)


def is_finite(value: Column) -> Column:
    """Whether a value can enter statistics. NaN sorts above all numbers, so it fails too."""
    return (value > -FINITE_LIMIT) & (value < FINITE_LIMIT)


def validate_bin_size(size: int) -> int:
    """Return ``size``, refusing anything but a positive whole number."""
    if isinstance(size, bool) or not isinstance(size, int) or size <= 0:
        raise ValueError(f"the bin size must be a positive whole number, not {size!r}")
    return size


def floor_to_bin(value: Column, size: int = 1) -> Column:
    """The value rounded down to a multiple of ``size``; null for NaN or if that doesn't fit an int."""
    whole = F.floor(value)
    lower_edge = (
        whole if validate_bin_size(size) == 1 else whole - F.pmod(whole, F.lit(size))
    )
    return F.when(F.abs(value) < 2.0**62, lower_edge.try_cast("int"))


def histogram_bin_index(value: Column, width: Column | float) -> Column:
    """The histogram bar that holds a value; bar 0 starts at zero."""
    return F.floor(value / width)


def choose_bin_width(
    span: float, whole: bool = False, target: int = TARGET_BUCKETS
) -> float:
    """The smallest 1, 2 or 5 times a power of ten that covers ``span`` in ``target`` bars.

    Bars of ``whole`` numbers are never narrower than 1.
    """
    needed = span / target
    if needed <= 0 or (whole and needed <= 1):
        return 1.0
    exponent = math.floor(math.log10(needed))
    widths = (
        float(f"{digit}e{power}")
        for power in range(exponent - 1, exponent + 2)
        for digit in (1, 2, 5)
    )
    return next(width for width in widths if width >= needed)


def gauge_band(
    value: Column, bands: Sequence[tuple[float, float]] = GAUGE_BANDS
) -> Column:
    """The first band that holds the value, as ``10-20``. Upper bounds are excluded."""
    matches = [
        F.when((value >= low) & (value < high), f"{low:g}-{high:g}")
        for low, high in bands
    ]
    return F.coalesce(*matches, F.lit(None).cast("string"))


def dew_point(temperature: Column, humidity: Column) -> Column:
    """The temperature at which the air's moisture condenses; null for implausible values."""
    plausible = temperature.between(*_MAGNUS_RANGE) & (humidity > 0) & (humidity <= 100)
    moisture = F.ln(humidity / 100) + _MAGNUS_SLOPE * F.try_divide(
        temperature, _MAGNUS_DEGREES + temperature
    )
    return F.when(
        plausible, F.try_divide(_MAGNUS_DEGREES * moisture, _MAGNUS_SLOPE - moisture)
    )


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Move a value into a closed range. Null stays null."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
