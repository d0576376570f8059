"""Rider recommendations based on air quality and weather: outing score, advice bands and gear."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from airshed.functions.calendar import in_dry_season
from airshed.functions.numeric import round_for_comparison, holds

# PM2.5 thresholds in µg/m³: filter recommended, health guideline and smoke.
PM25_FILTER = 12
PM25_GUIDELINE = 15
PM25_SMOKE = 25

# Rider advice as (minimum score, label) pairs; FINE_ADVICE_BANDS adds two bands.
ADVICE_BANDS = (
    (75, "Ótimo para sair"),
    (55, "Favorável"),
    (35, "Use filtro de ar"),
    (0, "Evite ou use EPI completo"),
)
FINE_ADVICE_BANDS = (
    (75, "Ótimo para sair"),
    (65, "Bom para sair"),
    (55, "Favorável"),
    (45, "Use máscara N95"),
    (35, "Use filtro de ar"),
    (0, "Evite ou use EPI completo"),
)

COLD_MONTHS = (6, 7, 8)


def outing_score(pm25: Column, month: Column) -> Column:
    """Compute a 0-100 score, deducting 80 points per 50 µg/m³ of PM2.5 and 10 in the dry season."""
    score = 100 - 80 * pm25 / 50 - 10 * in_dry_season(month).cast("int")
    return (
        F.when(score < 0, 0).when(score > 100, 100).otherwise(F.rint(score).cast("int"))
    )


def classify_score(
    score: Column, bands: Sequence[tuple[int, str]] = ADVICE_BANDS
) -> Column:
    """Return the advice for the first band whose minimum score is met."""
    return F.coalesce(
        *[F.when(score >= min_score, advice) for min_score, advice in bands]
    )


def recommend_gear(pm25: Column, no2: Column, rain_6h: Column, month: Column) -> Column:
    """Return an array of recommended gear, containing only ``standard`` if no condition applies."""
    conditions = {
        "filter_helmet": pm25 > PM25_FILTER,
        "extra_caution": pm25 > PM25_GUIDELINE,
        "n95_mask": pm25 > PM25_SMOKE,
        "closed_visor": no2 > 40,
        "rain_cover": (rain_6h > 5) & (round_for_comparison(rain_6h, 6) > 5),
        "lined_jacket": month.isin(*COLD_MONTHS),
    }
    gear_csv = F.concat_ws(
        ",", *[F.when(condition, gear) for gear, condition in conditions.items()]
    )
    return F.split(F.coalesce(F.nullif(gear_csv, F.lit("")), F.lit("standard")), ",")


def gear_guide_conditions() -> dict[str, Column]:
    """Return the condition for each gear guide item, for use on hourly station readings."""
    pm25, temp = F.col("pm25"), F.col("temp")
    wind_kmh = F.col("wind_speed") * 3.6
    return {
        "filter_helmet": pm25 > PM25_FILTER,
        "n95_mask": pm25 > PM25_SMOKE,
        "lined_jacket": temp < 18,
        "vented_jacket": temp > 30,
        "extra_water": (temp > 30) & (F.col("rh") < 40),
        "rain_cover": F.col("rain") > 2,
        "closed_visor": (wind_kmh > 30) | (pm25 > PM25_SMOKE),
        "warm_gloves": temp < 15,
        "personal_monitor": pm25.isNull(),
    }


def is_favourable(aqi: Column, temperature: Column) -> Column:
    """Return whether AQI is below 20 and temperature is below 30; false if either is null."""
    return holds((aqi < 20) & (temperature < 30))


def card_score(favourable: Column) -> Column:
    """Return the score shown on the rider's home card."""
    return F.when(favourable, 82).otherwise(45)


def recommend_jacket(temperature: Column) -> Column:
    """Recommend a light jacket above 22 degrees, and a heavy one otherwise (including for null)."""
    return F.when(temperature > 22, "Leve/Ventilada").otherwise("Pesada")
