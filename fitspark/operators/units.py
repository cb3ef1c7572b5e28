"""Workouts of all devices in common units and local dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitspark.functions.times import parse_utc

# Per stored quantity: the converted column, and how each known unit is converted to it.
CONVERSIONS = {
    "distance": ("distance_km", {
        "km": lambda x: x, "m": lambda x: x / 1000, "mi": lambda x: x * 1.609344, "yd": lambda x: x * 0.0009144,
    }),
    "elevation_up": ("elevation_m", {"m": lambda x: x, "ft": lambda x: x * 0.3048}),
    "energy_burned": ("energy_kcal", {"kcal": lambda x: x, "kJ": lambda x: x / 4.184}),
    "temperature": ("temperature_c", {"degC": lambda x: x, "degF": lambda x: (x - 32) / 1.8}),
}


def _known(c: str) -> Column:
    return F.nanvl(F.col(c), F.lit(None).cast("double"))


def standard_units(workouts: DataFrame) -> DataFrame:
    """Every workout with its distance in km, climb in m, energy in kcal, temperature in
    degrees Celsius and pace in minutes per km, so that all devices add up.

    ``local_date`` is the date on the sender's clock. A missing or NaN quantity, and one in
    a unit that is not in ``CONVERSIONS``, gives NULL; ``unknown_units`` names the latter.
    """
    start = parse_utc(F.col("start_time"))
    values, unknown = [], []
    for quantity, (name, units) in CONVERSIONS.items():
        qty, unit, value = _known(f"{quantity}_qty"), F.col(f"{quantity}_units"), F.lit(None).cast("double")
        for known, convert in units.items():
            value = F.when(unit == known, convert(qty)).otherwise(value)
        values.append(value.alias(name))
        listed = F.coalesce(unit.isin(*units), F.lit(False))
        unknown.append(F.when(qty.isNotNull() & ~listed, F.lit(quantity)))
    converted = workouts.select(
        "id", "type", start.alias("start_ts"),
        F.when(start.isNotNull(), F.substring("start_time", 1, 10).try_cast("date")).alias("local_date"),
        "duration", *values, F.array_compact(F.array(*unknown)).alias("unknown_units"),
    )
    pace = F.when(F.col("distance_km") != 0, _known("duration") / 60 / F.col("distance_km"))
    return converted.select(*converted.columns[:-1], pace.alias("pace_km"), "unknown_units")


def unknown_unit_counts(converted: DataFrame) -> DataFrame:
    """How many values of each quantity have an unknown unit: quantity, workouts."""
    return converted.select(F.explode("unknown_units").alias("quantity")).groupBy("quantity").agg(
        F.count("*").alias("workouts")
    )
