"""Large tables are grouped and joined in parts of bounded size; a small limit stands for a large table here."""

import pytest

from aerobook import tables
from aerobook.operators import integrity
from aerobook.schema import RESERVATION, TICKET
from aerobook.streaming.upsert import reservation_state_upsert
from aerobook.tables import Tables


@pytest.mark.parametrize("by", ["flight_id", "ticket_id"])
def test_parts_grow_with_the_table(spark, sf01, monkeypatch, by):
    monkeypatch.setattr(tables, "TASK_BYTES", 16 * 1024, raising=False)
    tickets = Tables(spark, sf01).rows("ticket", "ticket_id", "flight_id", by=by)
    per_task = [r[0] for r in tickets.groupBy(tables.F.spark_partition_id()).count().select("count").collect()]
    assert len(per_task) > 15
    assert sum(per_task) == Tables(spark, sf01).ticket.select("ticket_id", "flight_id").distinct().count()


def test_tickets_without_a_reservation_are_checked_in_many_tasks(spark, sf01, monkeypatch):
    monkeypatch.setattr(tables, "TASK_BYTES", 16 * 1024)
    t = Tables(spark, sf01)
    # One ticket in a hundred names a reservation, an unknown one.
    tickets = t.ticket.withColumn("reservation_id", tables.F.expr("CASE WHEN ticket_id % 100 = 0 THEN -ticket_id END"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # large tables are over it
    try:
        marked = integrity._mark_table(tickets, TICKET, t)
        found = marked.groupBy(tables.F.spark_partition_id()).agg(tables.F.count("*"), tables.F.sum(tables.F.size("reasons"))).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert max(r[1] for r in found) < sum(r[1] for r in found) / 4


def test_keys_of_small_parent_tables_take_no_pass_of_their_own(spark, sf01):
    t = Tables(spark, sf01)
    spark.sparkContext.setJobGroup("marking", "")
    try:
        integrity._mark_table(t.reservation, RESERVATION, t)
        assert not list(spark.sparkContext.statusTracker().getJobIdsForGroup("marking"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize("task_bytes", [1, 16 * 1024 ** 2])
def test_unknown_keys_are_found_beside_small_and_large_parent_tables(spark, tmp_path, monkeypatch, task_bytes):
    monkeypatch.setattr(tables, "TASK_BYTES", task_bytes)
    parents = {}
    for name, key in (("passenger", "customer_id"), ("flight", "flight_id")):
        spark.createDataFrame([(1,), (1,), (2,), (None,)], f"{key} bigint").write.parquet(str(tmp_path / name))
        parents[name] = spark.read.parquet(str(tmp_path / name))
    held = [(1, 1, 1, False, "redeemed"), (1, 1, 1, False, "redeemed"), (2, None, 9, False, "redeemed"),
            (3, 9, None, True, "redeemed"), (None, 2, 2, True, "redeemed"), (5, 9, 9, True, "paid")]
    marked = integrity._mark_table(spark.createDataFrame(held, RESERVATION.struct), RESERVATION, parents)
    assert sorted(map(tuple, marked.select("reservation_id", "reasons").collect()), key=str) == [
        (1, []), (2, ["foreign_key:flight_id"]), (3, ["not_null:flight_id", "foreign_key:customer_id"]),
        (5, ["enum:state", "foreign_key:customer_id", "foreign_key:flight_id"]), (None, ["not_null:reservation_id"])]


def test_repeated_ids_are_counted_in_many_tasks(spark, sf01, monkeypatch):
    monkeypatch.setattr(tables, "TASK_BYTES", 16 * 1024)
    tickets = Tables(spark, sf01).ticket
    twice = integrity.primary_key_violations(tickets.unionByName(tickets), TICKET)
    per_task = [r[0] for r in twice.groupBy(tables.F.spark_partition_id()).count().select("count").collect()]
    assert sum(per_task) == tickets.select("ticket_id").distinct().count()
    assert max(per_task) < sum(per_task) / 8


@pytest.mark.parametrize(("task_bytes", "children_each"), [(16 * 1024 ** 2, 3), (1, 0), (1, 10 ** 6)])
def test_orphans_are_found_beside_small_and_large_parent_tables(spark, tmp_path, monkeypatch, task_bytes, children_each):
    monkeypatch.setattr(tables, "TASK_BYTES", task_bytes)
    monkeypatch.setattr(integrity, "CHILDREN_EACH", children_each)
    held = [(1, 1), (2, 7), (2, 7), (3, None), (None, 8), (4, 2)]
    spark.createDataFrame([(1,), (1,), (2,), (None,)], "customer_id bigint").write.parquet(str(tmp_path / "parent"))
    spark.createDataFrame(held, "ticket_id bigint, customer_id bigint").write.parquet(str(tmp_path / "child"))
    child, parent = (spark.read.parquet(str(tmp_path / name)) for name in ("child", "parent"))
    found = integrity.orphan_rows(child, "customer_id", parent)
    assert sorted(map(tuple, found.collect()), key=str) == [(2, 7), (2, 7), (None, 8)]


def test_reservations_are_merged_in_many_tasks(spark, sf01, monkeypatch, tmp_path):
    monkeypatch.setattr(tables, "TASK_BYTES", 16 * 1024)
    merged = reservation_state_upsert(spark, sf01, str(tmp_path))
    per_file = [r[0] for r in merged.groupBy(tables.F.input_file_name()).count().select("count").collect()]
    assert max(per_file) < sum(per_file) / 8
