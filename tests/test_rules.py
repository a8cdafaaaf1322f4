"""Column rules, integrity checks, graph closures and approximate figures."""

import json

from pyspark.sql import functions as F

from aerobook.operators import graph, integrity
from aerobook.plans import customers, passengers
from aerobook.tables import Tables
from tests.golden import ROWS, golden


def test_patronymics_follow_the_suffix_rule(spark):
    t = golden(spark, passenger=[(i, "S", name, None, 1, i, None)
                                 for i, name in enumerate(["Иван", "Сергей", "Павел", "Илья", "Ян", "Я", "Степан"], 1)])
    got = {r[0]: (r[1], r[2]) for r in passengers.derive_patronymic(spark, t).collect()}
    assert got[1] == ("Иванович", "Ивановна")
    assert got[2] == ("Сергеевич", "Сергеевна")
    assert got[3] == ("Павович", "Павовна")
    assert got[4] == ("Ильяич", "Ильяна")
    # Endings compare case-sensitively: "Ян" is not the listed ending "ян".
    assert got[5] == ("Янич", "Янна")
    assert got[6] == ("Яич", "Яна")
    assert got[7] == ("Степанович", "Степановна")


def test_phone_forms(spark):
    phones = ["+79001234567", "9001234567", "+7 9001234567", "8 (900) 123-45-67", "NULL", None, "12345", "79001234567"]
    t = golden(spark, passenger=[(i, "S", "F", None, 1, i, p) for i, p in enumerate(phones, 1)])
    got = {r[0]: r[1] for r in passengers.format_phone(spark, t).collect()}
    assert [got[i] for i in range(1, 9)] == ["+79001234567"] * 4 + [None, None, None, "+79001234567"]


def test_payloads_round_trip_as_json(spark, sf01):
    t = Tables(spark, sf01)
    for r in passengers.reservation_payloads(spark, t).limit(2000).collect():
        obj = json.loads(r.payload)
        assert list(obj) == ["reservation_id", "customer_id", "flight_id", "is_cancelled", "state"]
        assert obj["reservation_id"] == r.reservation_id and " " not in r.payload.replace(obj["state"], "")
    row = passengers.reservation_payloads(spark, golden(spark)).where("reservation_id = 4").first()
    assert row.payload == '{"reservation_id":4,"customer_id":null,"flight_id":3,"is_cancelled":true,"state":"expired"}'


def test_injected_violations_are_found_once_each(spark):
    dirty = golden(
        spark,
        passenger=ROWS["passenger"] + [(4, None, "F", None, 1, 9, None)],
        ticket=ROWS["ticket"] + [ROWS["ticket"][0], (7, 1, 99, None, 1, ROWS["ticket"][0][5], False)],
        reservation=ROWS["reservation"] + [(8, 1, 1, False, "paid")],
        voyage=ROWS["voyage"] + [(5, "T" * 65, "A", "B", 1, ROWS["voyage"][0][5], 1),
                                 (6, "Ж" * 64, "A", "B", 1, ROWS["voyage"][0][5], 1)])
    got = sorted(map(tuple, integrity.validate_booking_tables(spark, dirty).collect()))
    assert got == [("passenger", "not_null", "surname", 4), ("reservation", "enum", "state", 8),
                   ("ticket", "foreign_key", "flight_id", 7), ("ticket", "primary_key", "ticket_id", 1),
                   ("voyage", "length", "title", 5)]
    assert integrity.validate_booking_tables(spark, golden(spark)).count() == 0


def test_quarantine_cascades_from_parents(spark, tmp_path):
    dirty = golden(spark, flight=ROWS["flight"] + [(6, 99, 1, 5, ROWS["flight"][0][4])],
                   ticket=ROWS["ticket"] + [(7, 1, 6, None, 1, ROWS["ticket"][0][5], False)])
    counts = {r[0]: (r[1], r[2]) for r in integrity.quarantine_invalid_rows(spark, dirty, str(tmp_path)).collect()}
    assert counts["flight"] == (5, 1) and counts["ticket"] == (6, 1) and counts["voyage"] == (4, 0)


def test_delete_blocked(spark):
    got = {(r[0], r[1]): r[2] for r in integrity.delete_blocked_parents(spark, golden(spark)).collect()}
    assert got[("voyage", 1)] is True and got[("voyage", 4)] is False
    assert got[("reservation", 2)] is False and got[("passenger", 3)] is True


def components_by_hand(rows):
    """Union-find over shared passports and normalised phones."""
    import re
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def phone(p):
        if p is None:
            return None
        d = re.sub(r"[^0-9]", "", p)
        if len(d) == 10:
            return d
        if len(d) == 11 and d[0] in "78":
            return d[1:]
        return None

    seen = {}
    for cid, series, number, ph in rows:
        for key in (("p", series, number) if series is not None and number is not None else None,
                    ("t", phone(ph)) if phone(ph) else None):
            if key is None:
                continue
            if key in seen:
                a, b = find(seen[key]), find(cid)
                parent[max(a, b)] = min(a, b)
            else:
                seen[key] = cid
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), []).append(cid)
    return {cid: (min(g), len(g)) for g in groups.values() for cid in g}


def test_identity_clusters_match_union_find(spark, sf01):
    t = Tables(spark, sf01)
    people = [tuple(r) for r in t.passenger.select("customer_id", "passport_series", "passport_number", "phone_number").distinct().collect()]
    want = components_by_hand(people)
    got = {r[0]: (r[1], r[2]) for r in graph.passenger_identity_clusters(spark, t).collect()}
    assert got == want


def test_identity_clusters_chain_transitively(spark):
    rows = [(1, "A", "F", None, 1, 1, "+79000000001"), (2, "B", "F", None, 2, 2, "89000000001"),
            (3, "C", "F", None, 2, 2, None), (4, "D", "F", None, 3, 3, "NULL"), (5, "E", "F", None, 4, 4, "NULL")]
    got = sorted(map(tuple, graph.passenger_identity_clusters(spark, golden(spark, passenger=rows)).collect()))
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]


def test_approximate_distinct_passengers_within_tolerance(spark, sf01, duck01):
    got = {r[0]: r[1] for r in customers.approx_distinct_passengers_per_voyage(spark, sf01).collect()}
    want = dict(duck01.execute(customers.APPROX_DISTINCT_PASSENGERS_EXACT_SQL).fetchall())
    assert got.keys() == want.keys()
    for k, exact in want.items():
        assert abs(got[k] - exact) <= (2 if exact < 100 else 0.05 * exact), (k, got[k], exact)


def test_approximate_quantiles_within_rank_tolerance(spark, sf01, duck01):
    import math
    got = {r[0]: (r[1], r[2]) for r in customers.approx_lead_time_quantiles(spark, sf01).collect()}
    values = {}
    for voyage, lead in duck01.execute(
            "SELECT f.voyage_id, CAST(f.departure_datetime AS DATE) - t.bought_at FROM "
            "(SELECT DISTINCT ticket_id, flight_id, bought_at FROM ticket) t "
            "JOIN (SELECT DISTINCT flight_id, voyage_id, departure_datetime FROM flight) f USING (flight_id)").fetchall():
        values.setdefault(voyage, []).append(lead)
    assert got.keys() == values.keys()
    for voyage, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, value in zip((0.5, 0.9), got[voyage]):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == value]
            assert ranks and min(abs(r - exact) for r in ranks) <= 0.01 * n, (voyage, q)


def test_hot_key_split_gives_the_same_manifest(spark, sf01, duck01):
    from aerobook.plans import operations
    from tests.helpers import assert_same_bag
    assert_same_bag(operations.flight_manifest(spark, sf01, hot_rows=50), duck01, operations.FLIGHT_MANIFEST_SQL)


def test_hot_key_split_keeps_null_and_cold_keys(spark):
    from aerobook.operators.joins import hot_keys, join_splitting_hot_keys
    big = spark.createDataFrame([(1, "a")] * 5 + [(2, "b"), (None, "c"), (3, "d")], "k int, v string")
    small = spark.createDataFrame([(1, "one"), (2, "two")], "k int, name string")
    assert hot_keys(big, "k", hot_rows=2) == [1]
    left = sorted(map(tuple, join_splitting_hot_keys(big, small, "k", "left", hot_rows=2).collect()),
                  key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    assert left == [(1, "a", "one")] * 5 + [(2, "b", "two"), (3, "d", None), (None, "c", None)]
    inner = join_splitting_hot_keys(big, small, "k", "inner", hot_rows=2).count()
    assert inner == 6


def test_quarantine_counts_match_duckdb_cascade(spark, sf01, tmp_path):
    from aerobook.schema import BOOKING_TABLES
    from tests.conftest import duck_over
    con = duck_over(sf01)
    want = {}
    for spec in BOOKING_TABLES:
        n, key = spec.name, spec.id_column
        conds = [f"{c} IS NULL" for c in spec.required]
        conds += [f"({c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in vals)}))" for c, vals in spec.enums.items()]
        conds += [f"length({c}) > {m}" for c, m in spec.max_length.items()]
        conds.append(f"{key} IN (SELECT {key} FROM d GROUP BY {key} HAVING COUNT(*) > 1)")
        conds += [f"({c} IS NOT NULL AND {c} NOT IN (SELECT {pk} FROM kept_{parent} WHERE {pk} IS NOT NULL))"
                  for c, (parent, pk) in spec.foreign_keys.items()]
        bad = " OR ".join(conds)
        con.execute(f"CREATE TEMP TABLE kept_{n} AS WITH d AS (SELECT DISTINCT * FROM {n}) "
                    f"SELECT * FROM d WHERE NOT COALESCE({bad}, false)")
        total = con.execute(f"SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {n})").fetchone()[0]
        kept = con.execute(f"SELECT COUNT(*) FROM kept_{n}").fetchone()[0]
        want[n] = (kept, total - kept)
    got = {r[0]: (r[1], r[2]) for r in integrity.quarantine_invalid_rows(spark, sf01, str(tmp_path)).collect()}
    assert got == want
