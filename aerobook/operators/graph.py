"""Graph closures over the tables: route reachability and passenger identity
clusters.

Both are iterative joins. Every round's result is checkpointed to the shared
checkpoint folder, so lineage stays short and a lost executor recomputes at
most one round. The number of rounds is bounded by the graph's diameter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerobook.functions.expressions import format_phone
from aerobook.operators.joins import join_splitting_hot_keys
from aerobook.session import shared_root
from aerobook.tables import Tables


def reachable_destinations(spark, source, max_legs: int | None = None) -> DataFrame:
    """Every destination reachable from each departure point, with the fewest legs.

    A breadth-first search run as joins: round k extends the pairs first
    reached in round k-1 by one voyage and keeps only pairs not reached
    before. Points compare exactly as stored; a voyage from a point to
    itself is ignored. ``max_legs`` optionally stops the search early.
    """
    t = Tables.of(spark, source)
    shared_root(spark)
    edges = (t.voyage.select(F.col("departure_point").alias("src"), F.col("destination_point").alias("dst"))
             .where(F.col("src") != F.col("dst")).distinct().checkpoint())
    frontier = (edges.select(F.col("src").alias("origin"), F.col("dst").alias("destination"))
                .withColumn("min_legs", F.lit(1)).checkpoint())
    levels = [frontier]
    legs = 1
    while max_legs is None or legs < max_legs:
        legs += 1
        reached = reduce(DataFrame.unionByName, levels).select("origin", "destination")
        step = (frontier.join(edges, frontier["destination"] == edges["src"])
                .select("origin", F.col("dst").alias("destination"))
                .where(F.col("origin") != F.col("destination")).distinct()
                .join(reached, ["origin", "destination"], "left_anti")
                .withColumn("min_legs", F.lit(legs))
                .checkpoint())
        if step.isEmpty():
            break
        levels.append(step)
        frontier = step
    return reduce(DataFrame.unionByName, levels).withColumn("min_legs", F.col("min_legs").cast("int"))


REACHABLE_DESTINATIONS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT departure_point AS src, destination_point AS dst FROM voyage
                     WHERE departure_point <> destination_point),
r(origin, destination, legs) USING KEY (origin, destination) AS (
  SELECT src, dst, 1 FROM e
  UNION
  SELECT r.origin, e.dst, r.legs + 1 FROM r JOIN e ON e.src = r.destination
  WHERE r.origin <> e.dst
    AND NOT EXISTS (SELECT 1 FROM recurring.r x WHERE x.origin = r.origin AND x.destination = e.dst AND x.legs <= r.legs + 1))
SELECT origin, destination, MIN(legs)::INT AS min_legs FROM r GROUP BY ALL
"""


def passenger_identity_clusters(spark, source) -> DataFrame:
    """Customer records that are likely one person: connected by shared passports or phones.

    Customers and the link keys they carry (a passport, a normalised phone)
    form a bipartite graph; each round every key takes the smallest label of
    its customers and every customer the smallest label of its keys, until
    no label changes. No pair of customers is ever listed, so a passport
    shared by very many records costs one row per record, not per pair, and
    such a hot key's rows are joined against a broadcast of its label. The
    final label is the smallest customer_id of the cluster.
    """
    t = Tables.of(spark, source)
    shared_root(spark)
    people = t.passenger.select("customer_id", "passport_series", "passport_number", "phone_number").distinct()
    passport_key = F.when(F.col("passport_series").isNotNull() & F.col("passport_number").isNotNull(),
                          F.concat_ws(":", F.lit("passport"), F.col("passport_series").cast("string"),
                                      F.col("passport_number").cast("string")))
    phone_key = F.concat(F.lit("phone:"), format_phone("phone_number"))
    links = (people.select("customer_id", F.explode(F.array(passport_key, phone_key)).alias("link"))
             .where(F.col("link").isNotNull()).distinct().checkpoint())
    labels = people.select("customer_id").distinct().withColumn("label", F.col("customer_id")).checkpoint()
    while True:
        key_labels = (links.join(labels, "customer_id").groupBy("link")
                      .agg(F.min("label").alias("key_label")))
        offered = (join_splitting_hot_keys(links, key_labels, "link", "inner").groupBy("customer_id")
                   .agg(F.min("key_label").alias("offered")))
        updated = (labels.join(offered, "customer_id", "left")
                   .select("customer_id", F.least("label", F.coalesce("offered", "label")).alias("label"),
                           (F.coalesce("offered", "label") < F.col("label")).alias("changed"))
                   .checkpoint())
        labels = updated.select("customer_id", "label")
        if updated.where("changed").isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count("*").alias("cluster_size"))
    return (labels.join(sizes, "label")
            .select("customer_id", F.col("label").alias("cluster_id"), "cluster_size"))
