"""Upkeep of the booking tables: cancelling flights that sold nothing, merging customer records of
one person, and the history of each reservation.

The jobs that change tables write the next snapshot and leave their input as it is.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerobook.operators.graph import passenger_identity_clusters
from aerobook.operators.joins import join_splitting_hot_keys
from aerobook.plans.common import flights
from aerobook.session import new_run_dir
from aerobook.sources.snapshots import SnapshotWriter
from aerobook.tables import Tables

TRACKED = ["customer_id", "flight_id", "is_cancelled", "state", "place"]


def reservation_history(spark, source) -> DataFrame:
    """Every version of each reservation with the time it was valid, from the change feed.

    Changes are taken by time, then change_id, whatever order they arrived in. A change that leaves
    customer, flight, cancellation, state and place as they were opens no version. The last version
    stays open (``valid_to`` null).
    """
    t = Tables.of(spark, source)
    by_time = Window.partitionBy("reservation_id").orderBy("changed_at", "change_id")
    same = reduce(and_, [F.col(c).eqNullSafe(F.lag(c).over(by_time)) for c in TRACKED])
    opens = (t.rows("reservation_change", by="reservation_id")
             .withColumn("_opens", F.lag("change_id").over(by_time).isNull() | ~same).where("_opens"))
    return opens.select("reservation_id", F.row_number().over(by_time).alias("version"), *TRACKED,
                        F.col("changed_at").alias("valid_from"), F.lead("changed_at").over(by_time).alias("valid_to"))


RESERVATION_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT * FROM reservation_change),
n AS (SELECT *, row_number() OVER w AS nr,
        hash(customer_id, flight_id, is_cancelled, state, place) AS now,
        lag(hash(customer_id, flight_id, is_cancelled, state, place)) OVER w AS before
      FROM c WINDOW w AS (PARTITION BY reservation_id ORDER BY changed_at, change_id))
SELECT reservation_id, row_number() OVER w AS version, customer_id, flight_id, is_cancelled, state, place,
       changed_at AS valid_from, lead(changed_at) OVER w AS valid_to
FROM n WHERE nr = 1 OR now <> before WINDOW w AS (PARTITION BY reservation_id ORDER BY changed_at, change_id)
"""


def cancel_unsold_flights(spark, source, output_dir: str | None = None) -> DataFrame:
    """Cancel flights without any ticket in force, with their open reservations; list whom to notify.

    Writes the cancelled flights beside the next snapshot, in which exactly the listed reservations
    turn cancelled. Returns one row per reservation cancelled by this run, so a run on the new snapshot
    returns none.
    """
    t = Tables.of(spark, source)
    w = SnapshotWriter(spark, t, output_dir or new_run_dir(spark, "cancel_unsold_flights"))
    sold = t.ticket.where(~F.col("is_returned")).select("flight_id").distinct()
    unsold = flights(t, "departure_datetime").join(sold, "flight_id", "left_anti")
    unsold = spark.read.parquet(w.write_side("cancelled_flights", unsold))
    hit = unsold.select("flight_id", F.lit(True).alias("_unsold"))
    marked = t.reservation.join(hit, "flight_id", "left")
    w.replace("reservation", marked.withColumn(
        "is_cancelled", F.when(~F.col("is_cancelled") & F.col("_unsold"), F.lit(True)).otherwise(F.col("is_cancelled"))))
    w.commit()
    return (t.rows("reservation").where(~F.col("is_cancelled")).join(unsold, "flight_id")
            .select("reservation_id", "flight_id", "customer_id", "departure_datetime"))


CANCEL_UNSOLD_FLIGHTS_SQL = """
SELECT DISTINCT r.reservation_id, r.flight_id, r.customer_id, f.departure_datetime
FROM reservation r JOIN flight f USING (flight_id)
WHERE NOT r.is_cancelled AND r.flight_id NOT IN (SELECT flight_id FROM ticket WHERE NOT is_returned)
"""


def merge_duplicate_passengers(spark, source, output_dir: str | None = None) -> DataFrame:
    """Merge the customer records of each identity cluster into one and move tickets and reservations to it.

    The merged record has the smallest customer_id of its cluster; every other column comes from the
    record with the smallest id that has a value there. Null and unknown customers of tickets and
    reservations stay. Returns the merged passenger table of the next snapshot.
    """
    t = Tables.of(spark, source)
    w = SnapshotWriter(spark, t, output_dir or new_run_dir(spark, "merge_duplicate_passengers"))
    clusters = spark.read.parquet(w.write_side(
        "clusters", passenger_identity_clusters(spark, t).select("customer_id", "cluster_id")))
    people = t.rows("passenger")
    first_known = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("customer_id"))).alias(c)
                   for c in people.columns if c != "customer_id"]
    w.replace("passenger", people.join(clusters, "customer_id").groupBy("cluster_id").agg(*first_known)
              .withColumnRenamed("cluster_id", "customer_id"))
    moved = clusters.where("customer_id <> cluster_id")
    for name in ("ticket", "reservation"):
        w.replace(name, join_splitting_hot_keys(t[name], moved, "customer_id", "left")
                  .withColumn("customer_id", F.coalesce("cluster_id", "customer_id")))
    return w.commit().passenger
