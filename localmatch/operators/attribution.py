"""How searches and views lead to bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from localmatch.functions.geo import register_distance_function

VIEWS = ("provider_view", "search_click")


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Per provider: users who viewed it, and those who then messaged or booked it.

    ``events`` are interaction events. Each user and provider come down to three times
    first, so repeated events and busy users cost one row a pair.
    """
    when = lambda *sources: F.when(F.col("source").isin(*sources), F.col("created_at"))
    pairs = events.filter("user_id > 0 and item_id > 0").groupBy("user_id", "item_id").agg(
        F.min(when(*VIEWS)).alias("viewed"),
        F.max(when("message")).alias("messaged"),
        F.max(when("booking")).alias("booked"),
    )
    return (
        pairs.filter("viewed is not null")
        .groupBy(F.col("item_id").alias("provider_id"))
        .agg(
            F.count(F.lit(1)).alias("viewers"),
            F.count_if(F.col("messaged") >= F.col("viewed")).alias("contacted"),
            F.count_if(F.col("booked") >= F.col("viewed")).alias("booked"),
        )
        .withColumn("conversion_rate", F.col("booked") / F.col("viewers"))
    )


def latest_search(bookings: DataFrame, searches: DataFrame, days: int = 30) -> DataFrame:
    """(booking_id, request_id) of each user's latest search up to each booking.

    Searches of the booking's own day are found in a window over user and day, older ones
    in a window over the user's days, one row a day. So even a user behind much of
    the traffic never fills one task with all its rows.
    """
    day = lambda ts: F.to_date(ts)
    search = F.struct("submitted_at", F.col("request_id").alias("found"))
    nothing = F.lit(None).cast("struct<submitted_at: timestamp_ntz, found: bigint>")
    asked = searches.filter("user_id is not null").select(
        "user_id", F.col("submitted_at").alias("at"), F.lit(0).alias("order"),
        F.lit(None).cast("bigint").alias("booking_id"), search.alias("search"),
    )
    booked = bookings.filter("seeker_id is not null and created_at is not null").select(
        F.col("seeker_id").alias("user_id"), F.col("created_at").alias("at"), F.lit(1).alias("order"),
        F.col("id").alias("booking_id"), nothing.alias("search"),
    )
    rows = asked.unionByName(booked).withColumn("day", day("at"))
    in_day = Window.partitionBy("user_id", "day").orderBy("at", "order", "search.found")
    rows = rows.withColumn("today", F.last("search", ignorenulls=True).over(in_day))
    days_before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = rows.groupBy("user_id", "day").agg(F.max("search").alias("search")).select(
        "user_id", "day", F.last("search", ignorenulls=True).over(days_before).alias("earlier")
    )
    found = rows.filter("booking_id is not null").join(earlier, ["user_id", "day"])
    found = found.withColumn("search", F.coalesce("today", "earlier"))
    recent = F.col("search.submitted_at") > F.col("at") - F.make_dt_interval(F.lit(days))
    return found.filter(recent).select("booking_id", F.col("search.found").alias("request_id"))


def booking_attribution(bookings: DataFrame, requests: DataFrame, providers: DataFrame) -> DataFrame:
    """Each booking with the search before it, and how far the booked provider was from there."""
    register_distance_function(bookings.sparkSession)
    search = requests.select("request_id", "lat", "lng", "radius")
    place = providers.select(F.col("id").alias("provider_id"), "latitude", "longitude")
    out = bookings.select(F.col("id").alias("booking_id"), "provider_id")
    out = out.join(latest_search(bookings, requests), "booking_id", "left")
    out = out.join(search, "request_id", "left").join(place, "provider_id", "left")
    out = out.withColumn("distance_km", F.expr("distance_km(lat, lng, latitude, longitude)"))
    within = (F.col("distance_km") <= F.col("radius")).alias("within_radius")
    return out.select("booking_id", "request_id", "distance_km", within)
