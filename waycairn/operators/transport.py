"""Transport options from the departure origin to the start of an outing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    format_string,
    lit,
    rint,
    struct,
    when,
)

from waycairn.functions.arrays import array_of_non_null
from waycairn.functions.geo import format_coordinates, distance_km, is_unresolved
from waycairn.functions.numbers import round_exact
from waycairn.sources.scratch import stage_with_metrics

DRIVE_SERVICES = ("drive_primary", "drive_secondary")
SERVICES = (*DRIVE_SERVICES, "cycle")

ASSUMED_SPEED_KMH = 50.0
# Maximum straight-line distances for suggesting commuter trains and cycling.
COMMUTER_KM = 60
CYCLING_KM = 20

# Placeholders: origin, destination and Google Maps travel mode.
DIRECTIONS_URL_TEMPLATE = (
    "https://www.google.com/maps/dir/?api=1&origin=%s&destination=%s&travelmode=%s"
)


def _approach_km() -> Column:
    return distance_km(col("departure_origin"), col("activity_start"))


def _routed_drive() -> Column:
    return coalesce(*(col(f"{service}_reply.answer") for service in DRIVE_SERVICES))


def with_transport(requests: DataFrame) -> DataFrame:
    """Add ``transport`` options to requests that include their latest responses from ``SERVICES``.

    The array is empty if the departure origin is unresolved, and null if a coordinate is missing.
    """
    km = col("approach_km")
    rounded_km = col("rounded_km")
    drive_route = _routed_drive()
    cycle_route = when(km <= CYCLING_KM, col("cycle_reply.answer"))

    def build_option(
        mode: str, link_mode: str, notes: Column, **metrics: Column
    ) -> Column:
        null_double = lit(None).cast("double")
        return struct(
            lit(mode).alias("travel_mode"),
            metrics.get("distance_km", rounded_km).alias("distance_km"),
            metrics.get("duration_min", lit(0.0)).alias("duration_min"),
            notes.alias("notes"),
            metrics.get("cycle_km", null_double).alias("cycle_km"),
            metrics.get("cycle_min", null_double).alias("cycle_min"),
            format_string(
                DIRECTIONS_URL_TEMPLATE, "link_from", "link_to", lit(link_mode)
            ).alias("map_link"),
        )

    car = build_option(
        "car",
        "driving",
        lit(["parking", "loop_parking"]),
        distance_km=coalesce(drive_route["distance_km"], rounded_km),
        duration_min=coalesce(
            drive_route["duration_min"], rint(km / ASSUMED_SPEED_KMH * 60)
        ),
    )
    train_type = when(km <= COMMUTER_KM, "commuter").otherwise("intercity")
    transit = build_option(
        "public_transport", "transit", array(train_type, lit("bike_carriage"))
    )
    other = build_option(
        "other",
        "walking",
        array_of_non_null(
            when(cycle_route.isNotNull(), "cycle"), lit("car_share"), lit("taxi")
        ),
        cycle_km=cycle_route["distance_km"],
        cycle_min=cycle_route["duration_min"],
    )
    options = when(is_unresolved(col("departure_origin")), array()).when(
        km.isNotNull(), array(car, transit, other)
    )
    temp_columns = {
        "approach_km": _approach_km(),
        "link_from": format_coordinates(col("departure_origin"), separator=","),
        "link_to": format_coordinates(col("activity_start"), separator=","),
    }
    return (
        requests.withColumns(temp_columns)
        .withColumn("rounded_km", round_exact(km, 1))
        .withColumn("transport", options)
        .drop(*temp_columns, "rounded_km")
    )


def estimate_drive_times(requests: DataFrame) -> DataFrame:
    """Predict driving minutes for unrouted plans from the minutes per km of the routed ones.

    ``requests`` must include their latest responses from ``DRIVE_SERVICES``. The model is a least-squares
    line through the origin. Its three aggregates are collected in the same pass that stages the trips.
    """
    km = col("straight_km")
    minutes = col("routed_min")
    is_resolved = ~is_unresolved(col("departure_origin")) & ~is_unresolved(
        col("activity_start")
    )
    trips, metrics = stage_with_metrics(
        requests.filter(is_resolved).select(
            "plan_id",
            _approach_km().alias("straight_km"),
            _routed_drive()["duration_min"].alias("routed_min"),
        ),
        trips=count(minutes),
        products=F.sum(km * minutes),
        squares=F.sum(when(minutes.isNotNull(), km * km)),
    )
    minutes_per_km = (
        metrics["products"] / metrics["squares"]
        if metrics["squares"]
        else 60 / ASSUMED_SPEED_KMH
    )
    return trips.filter(minutes.isNull()).select(
        "plan_id",
        km,
        lit(minutes_per_km).alias("minutes_per_km"),
        lit(metrics["trips"]).cast("bigint").alias("trained_on"),
        (km * minutes_per_km).alias("predicted_min"),
    )
