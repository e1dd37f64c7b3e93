"""Plausibility checks for fact rows and expressions for trip endpoints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from farehouse.functions.times import DAY, MINUTE, duration_micros

ROUTE = ("pickup_location_id", "dropoff_location_id")


def has_route() -> Column:
    return expr("pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL")


def has_possible_duration() -> Column:
    """Check that the trip duration is positive and at most 24 hours."""
    return duration_micros().between(1, DAY)


def has_usual_duration() -> Column:
    """Check that the trip duration is between 1 and 180 minutes."""
    return duration_micros().between(MINUTE, 180 * MINUTE)


def is_ordinary_ride() -> Column:
    """Check for a positive distance of at most 100 miles and a typical duration, so that speed is meaningful."""
    return expr("trip_distance > 0 AND trip_distance <= 100") & has_usual_duration()


def explode_trip_endpoints() -> Column:
    """Explode each trip into a pickup row and a drop-off row with ``is_pickup``, ``location_id`` and ``at``."""
    return expr("""inline(array(
               named_struct('is_pickup', true, 'location_id', pickup_location_id, 'at', pickup_datetime),
               named_struct('is_pickup', false, 'location_id', dropoff_location_id, 'at', dropoff_datetime)
           ))""")
