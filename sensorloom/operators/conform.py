"""Conform readings to the format published by the source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bround, coalesce, col, lit, when

from sensorloom.config import RegistryDefaults
from sensorloom.functions.clock import HOUR, MINUTE, slot_index
from sensorloom.functions.columns import has_status
from sensorloom.functions.numeric import floor_at_zero, round_half_even
from sensorloom.operators.hourly import MACHINE_KEY

# Machines calibrate in the first minutes of every sixth UTC hour.
CALIBRATION_EVERY_HOURS = 6
CALIBRATION_MINUTES = 11


def in_calibration_period(every_hours: int, minutes: int) -> Column:
    """Return whether a reading falls in the first `minutes` of each `every_hours`-hour period."""
    if 24 % every_hours:
        raise ValueError(
            f"Calibration must recur evenly within a day, not every {every_hours} h"
        )
    minute_of_period = slot_index("reading_timestamp", MINUTE) % (every_hours * HOUR)
    return coalesce(minute_of_period < minutes, lit(False))


def mask_calibration(
    df: DataFrame,
    every_hours: int = CALIBRATION_EVERY_HOURS,
    minutes: int = CALIBRATION_MINUTES,
) -> DataFrame:
    """Relabel running readings in a calibration period, zero their throughput, add `was_masked`."""
    should_mask = has_status("running") & in_calibration_period(every_hours, minutes)
    replacements = {"status": "calibrating", "throughput_samples_hr": 0}
    return df.withColumn("was_masked", should_mask).withColumns(
        {
            name: when(col("was_masked"), value).otherwise(col(name))
            for name, value in replacements.items()
        }
    )


def conform_measures(df: DataFrame) -> DataFrame:
    """Floor vibration, power and throughput at 0, and round to the sensors' resolution."""
    return df.withColumns(
        {
            "temperature_c": round_half_even("temperature_c", 2),
            "vibration_mm_s": round_half_even(floor_at_zero("vibration_mm_s"), 3),
            "power_draw_kw": round_half_even(floor_at_zero("power_draw_kw"), 2),
            "throughput_samples_hr": bround(
                floor_at_zero("throughput_samples_hr")
            ).cast("long"),
        }
    )


def derive_machines(
    readings: DataFrame, defaults: RegistryDefaults = RegistryDefaults()
) -> DataFrame:
    """Build a registry of each distinct machine, site and model in the readings, with default dates."""
    model_install_dates = [
        when(col("model").contains(substring), lit(install_date))
        for substring, install_date in defaults.installed_by_model
    ]
    machines = (
        readings.filter(col("machine_id").isNotNull()).select(*MACHINE_KEY).distinct()
    )
    return machines.withColumns(
        {
            "install_date": coalesce(
                *model_install_dates, lit(defaults.installed_otherwise)
            ),
            "last_maintenance": lit(defaults.last_maintenance),
        }
    )
