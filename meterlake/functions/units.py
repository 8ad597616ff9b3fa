"""Unit conversions for consumption and temperature."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.functions.fields import int_or_default

# Maps each source unit to its standard reporting unit, which is 1000 times as large.
STANDARD_UNIT_MAP = {"wh": "kwh", "l": "cbm"}

# The mean outdoor temperature, in Celsius, below which buildings are assumed to need heating.
HEATING_BASE_CELSIUS = 16.5


def standard_unit(unit: Column) -> Column:
    """Lowercase the unit, mapping watt-hours to ``kwh`` and litres to ``cbm``."""
    unit_lower = F.lower(unit)
    return F.coalesce(
        *(
            F.when(unit_lower == source, target)
            for source, target in STANDARD_UNIT_MAP.items()
        ),
        unit_lower,
    )


def _conversion_factor(
    unit: Column, multiplier: Column, units_to_scale: list[str]
) -> Column:
    return int_or_default(multiplier, 1) / F.when(
        F.lower(unit).isin(units_to_scale), 1000
    ).otherwise(1)


def standard_factor(unit: Column, multiplier: Column) -> Column:
    """Return the factor that converts a meter's readings to actual consumption in its :func:`standard_unit`."""
    return _conversion_factor(unit, multiplier, list(STANDARD_UNIT_MAP))


def kwh_factor(unit: Column, multiplier: Column) -> Column:
    """Return the factor that converts an electricity meter's readings to actual consumption in kWh."""
    return _conversion_factor(unit, multiplier, ["wh"])


def fahrenheit_to_celsius(fahrenheit: Column) -> Column:
    """Convert a temperature from Fahrenheit to Celsius."""
    return ((fahrenheit - 32) * 5.0) / 9.0


def degree_days(mean_celsius: Column) -> Column:
    """Compute heating degree days: the base temperature minus the daily mean, or 0 on warmer days."""
    return F.when(mean_celsius >= HEATING_BASE_CELSIUS, 0.0).otherwise(
        HEATING_BASE_CELSIUS - mean_celsius
    )
