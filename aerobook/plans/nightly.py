"""The nightly run: from the day's reservation changes to clean tables and published reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerobook.operators.ids import assign_ids
from aerobook.operators.integrity import clean_tables, quarantine_invalid_rows
from aerobook.plans.publishing import publish_reports
from aerobook.session import new_run_dir
from aerobook.sources.snapshots import SnapshotWriter, read_snapshot
from aerobook.streaming.redeem import tickets_on_redeem
from aerobook.streaming.upsert import reservation_state_upsert
from aerobook.tables import Tables, spread


def utc_wall_clock(instant: Column) -> Column:
    """A timestamp as wall-clock time in UTC, whatever the session time zone."""
    seconds = (F.unix_micros(instant).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def issue_missing_tickets(spark, t: Tables, out: str) -> Tables:
    """Add a ticket for each redeemed reservation that no ticket names yet, from its first redeeming change."""
    first = (tickets_on_redeem(spark, t).where("reservation_id IS NOT NULL").groupBy("reservation_id")
             .agg(F.min_by(F.struct("change_id", "customer_id", "flight_id", "place", "bought_at", "is_returned"),
                           "change_id").alias("w")).select("reservation_id", "w.*"))
    named = spread(t.ticket.select("reservation_id").where("reservation_id IS NOT NULL"), "reservation_id")
    top = t.ticket.agg(F.coalesce(F.max("ticket_id"), F.lit(0))).scalar()
    w = SnapshotWriter(spark, t, out)
    w.append("ticket", assign_ids(first.join(named, "reservation_id", "left_anti"), ["change_id"], "ticket_id", start=top))
    return w.commit()


def expire_departed_reservations(spark, t: Tables, out: str) -> Tables:
    """Expire unpaid, uncancelled reservations whose flight left before the latest change of the feed."""
    now = t.reservation_change.agg(utc_wall_clock(F.max("changed_at"))).scalar()
    departed = (t.flight.where(F.col("departure_datetime") < now).select("flight_id").distinct()
                .withColumn("_departed", F.lit(True)))
    unpaid = (F.col("state") == "not_redeemed") & ~F.col("is_cancelled") & F.col("_departed")
    w = SnapshotWriter(spark, t, out)
    w.replace("reservation", t.reservation.join(departed, "flight_id", "left")
              .withColumn("state", F.when(unpaid, F.lit("expired")).otherwise(F.col("state"))))
    return w.commit()


def voyage_state(t: Tables) -> DataFrame:
    """Flights, tickets and reservations per voyage of tables without repeated ids, voyages without flights included."""
    sold = t.ticket.groupBy("flight_id").agg(F.count("*").alias("tickets"))
    booked = t.reservation.groupBy("flight_id").agg(
        F.count("*").alias("reservations"), F.count_if("is_cancelled").alias("cancelled"),
        F.count_if(F.col("state") == "expired").alias("expired"))
    counts = ["tickets", "reservations", "cancelled", "expired"]
    totals = (t.flight.select("flight_id", "voyage_id").join(sold, "flight_id", "left").join(booked, "flight_id", "left")
              .groupBy("voyage_id").agg(F.count("*").alias("flights"), *[F.sum(c).alias(c) for c in counts]))
    return (t.rows("voyage", "voyage_id").join(totals, "voyage_id", "left")
            .select("voyage_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["flights", *counts]]))


def nightly_booking_run(spark, source, output_dir: str | None = None) -> DataFrame:
    """Bring reservations and tickets up to date, set bad rows aside, publish the reports.

    Each step works on the snapshot that the one before committed, in a folder of its own under
    ``<out>``: ``merged``, ``ticketed``, ``expired``, ``checked`` and ``reports``. The input stays as it
    is, so a run can be repeated. Returns the state of every voyage that was kept.
    """
    t = Tables.of(spark, source)
    out = output_dir or new_run_dir(spark, "nightly_booking_run")
    reservation_state_upsert(spark, t, f"{out}/merged")
    t = issue_missing_tickets(spark, read_snapshot(spark, f"{out}/merged"), f"{out}/ticketed")
    t = expire_departed_reservations(spark, t, f"{out}/expired")
    quarantine_invalid_rows(spark, t, f"{out}/checked")
    kept = clean_tables(spark, f"{out}/checked")
    publish_reports(spark, kept, f"{out}/reports")
    return voyage_state(kept)
