"""Seats for passengers who lost theirs: on the same flight after a double sale, on a later one after a
cancellation.

Both are settled per flight or route by ranking: the n-th passenger in line gets the n-th seat. The jobs
write the next snapshot and leave their input as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerobook.operators.upkeep import cancel_unsold_flights
from aerobook.plans.common import aircraft_capacity, flights
from aerobook.plans.operations import free_seats_per_flight
from aerobook.session import new_run_dir
from aerobook.sources.snapshots import SnapshotWriter
from aerobook.tables import Tables


def reseat_passengers(spark, source, output_dir: str | None = None) -> DataFrame:
    """Give each ticket whose seat was sold before, or isn't on the aircraft, a free seat of its flight.

    Of several tickets for a seat the one with the smallest id keeps it. The others take the free seats by
    ascending ticket id while there are any. Returned tickets and flights of unknown aircraft take no part.
    Writes the next ticket table and returns the tickets that could not keep their seat.
    """
    t = Tables.of(spark, source)
    w = SnapshotWriter(spark, t, output_dir or new_run_dir(spark, "reseat_passengers"))
    seats = flights(t, "aircraft_id").join(aircraft_capacity(t), "aircraft_id").select("flight_id", "places_number")
    held = (t.rows("ticket", "ticket_id", "customer_id", "flight_id", "place", "is_returned", by="flight_id")
            .where(~F.col("is_returned")).drop("is_returned").join(seats, "flight_id"))
    same_seat = Window.partitionBy("flight_id", "place").orderBy("ticket_id")
    keeps = F.col("place").between(1, F.col("places_number")) & (F.row_number().over(same_seat) == 1)
    held = held.withColumn("keeps", keeps)
    in_line = Window.partitionBy("flight_id")
    moving = held.where("NOT keeps").withColumn("nth", F.row_number().over(in_line.orderBy("ticket_id")))
    # Only flights where someone waits for a seat have theirs listed.
    free = (moving.select("flight_id", "places_number").distinct().where("places_number > 0")
            .select("flight_id", F.explode(F.sequence(F.lit(1), "places_number")).alias("new_place"))
            .join(held.where("keeps").select("flight_id", F.col("place").alias("new_place")), ["flight_id", "new_place"], "left_anti")
            .withColumn("nth", F.row_number().over(in_line.orderBy("new_place"))))
    moved = moving.join(free, ["flight_id", "nth"], "left").select(
        "ticket_id", "customer_id", "flight_id", "place", F.col("new_place").isNotNull().alias("seated"), "new_place")
    moved = spark.read.parquet(w.write_side("reseated", moved))
    w.replace("ticket", t.ticket.join(moved.where("seated").select("ticket_id", "new_place"), "ticket_id", "left")
              .withColumn("place", F.coalesce("new_place", "place")))
    w.commit()
    return moved


def rebook_cancelled_passengers(spark, source, output_dir: str | None = None) -> DataFrame:
    """Move open reservations of cancelled flights to the next flight between the same points with a free seat.

    Who was to fly first is served first, then the smaller reservation id. Writes the next reservation table,
    where reservations without a new flight are cancelled, and returns one row per reservation with its new
    flight, if any.

    All free seats between two points stand in one row by departure. As reservations come in order of their
    own departure, each takes the seat after the last one taken, or the first one on a later flight if that is
    further on; so the seat of the n-th is n plus the largest lead so far, and a running maximum finds it.
    """
    t = Tables.of(spark, source)
    out = output_dir or new_run_dir(spark, "rebook_cancelled_passengers")
    waiting = cancel_unsold_flights(spark, t, f"{out}/cancelled")
    cancelled = spark.read.parquet(f"{out}/cancelled/cancelled_flights.parquet").select("flight_id")
    route = F.struct("departure_point", "destination_point").alias("route")
    flown = flights(t, "voyage_id", "departure_datetime").join(
        t.rows("voyage", "voyage_id", "departure_point", "destination_point"), "voyage_id").select("flight_id", "departure_datetime", route)
    offers = (flown.join(cancelled, "flight_id", "left_anti")
              .join(free_seats_per_flight(spark, t).where("free > 0").select("flight_id", "free"), "flight_id")
              .select("route", F.col("departure_datetime").alias("at"), F.lit(0).alias("waits"), F.col("flight_id").alias("id"),
                      F.struct("flight_id", "departure_datetime").alias("offer"), F.col("free").cast("bigint").alias("free")))
    queue = waiting.join(flown.select("flight_id", "route"), "flight_id").select(
        "route", F.col("departure_datetime").alias("at"), F.lit(1).alias("waits"), F.col("reservation_id").alias("id"),
        F.lit(None).cast(offers.schema["offer"].dataType).alias("offer"), F.lit(0).cast("bigint").alias("free"))
    by_time = Window.partitionBy("route").orderBy("at", "waits", "id").rowsBetween(Window.unboundedPreceding, 0)
    # For an offer, ``seat`` is its last one; for a reservation, the one that it takes.
    placed = (offers.unionByName(queue).withColumn("passed", F.sum("free").over(by_time)).withColumn("nth", F.sum("waits").over(by_time))
              .withColumn("lead", F.max(F.when(F.col("waits") == 1, F.col("passed") + 1 - F.col("nth"))).over(by_time))
              .withColumn("seat", F.when(F.col("waits") == 1, F.col("nth") + F.col("lead")).otherwise(F.col("passed"))))
    from_last = Window.partitionBy("route").orderBy(F.desc("seat"), "waits").rowsBetween(Window.unboundedPreceding, 0)
    found = (placed.withColumn("new", F.last("offer", ignorenulls=True).over(from_last)).where("waits = 1")
             .select(F.col("id").alias("reservation_id"), F.col("new.flight_id").alias("new_flight_id"),
                     F.col("new.departure_datetime").alias("new_departure")))
    w = SnapshotWriter(spark, t, out)
    result = spark.read.parquet(w.write_side("rebooked", waiting.join(found, "reservation_id", "left").select(
        "reservation_id", "customer_id", "flight_id", "new_flight_id", "new_departure")))
    listed = result.select("reservation_id", "new_flight_id", F.lit(True).alias("listed"))
    w.replace("reservation", t.reservation.join(listed, "reservation_id", "left")
              .withColumn("is_cancelled", F.col("is_cancelled") | F.coalesce(F.col("listed") & F.col("new_flight_id").isNull(), F.lit(False)))
              .withColumn("flight_id", F.coalesce("new_flight_id", "flight_id")))
    w.commit()
    return result
