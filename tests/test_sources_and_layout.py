"""Text loading, ids, layouts, publishing, registration and planning estimates."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from aerobook.operators.ids import assign_ids
from aerobook.plans import forecasting, publishing, reports
from aerobook.schema import SPECS, VOYAGE
from aerobook.sources import layout, text
from aerobook.sources.snapshots import read_snapshot
from aerobook.tables import Tables
from tests.golden import golden
from tests.helpers import shuffled_rows


def test_assign_ids_are_consecutive_in_order_across_partitions(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5003).alias("k")).distinct()
    got = assign_ids(df, ["k"], "new_id", start=100, partitions=5).collect()
    pairs = sorted((r.k, r.new_id) for r in got)
    assert [i for _, i in pairs] == list(range(101, 101 + len(pairs)))


def test_text_mode_keeps_null_marker_empty_and_word_null(spark, tmp_path):
    # Made-up seed lines: Cyrillic text, the word NULL, an empty field and the null marker.
    path = tmp_path / "customers.csv"
    path.write_text("Иванов,Иван,NULL,1234,567890,+79001234567\n"
                    "Петров,Пётр,\\N,1,2,\n"
                    "O'Neil,Ann,,3,4,\\N\n", encoding="utf-8")
    spec = SPECS["passenger"]
    rows = text.load_column_subset(spark, str(path), spec, spec.column_names[1:]).orderBy("customer_id").collect()
    assert [tuple(r) for r in rows] == [
        (1, "Иванов", "Иван", "NULL", 1234, 567890, "+79001234567"),
        (2, "Петров", "Пётр", None, 1, 2, ""),
        (3, "O'Neil", "Ann", "", 3, 4, None)]
    with_null = text.load_column_subset(spark, str(path), spec, spec.column_names[1:], null_value="NULL")
    assert with_null.orderBy("customer_id").first().patronymic is None


def test_bad_line_refuses_the_file(spark, tmp_path):
    path = tmp_path / "aircraft_types.csv"
    path.write_text("1,M1,Acme,10,100\n2,M2,Acme,ten,100\n", encoding="utf-8")
    with pytest.raises(ValueError):
        text.load_delimited(spark, str(path), SPECS["aircraft_type"])


def test_quoted_csv_keeps_commas_quotes_line_breaks_and_empty_text(spark, tmp_path):
    path = tmp_path / "voyages.csv"
    path.write_text('1,"Северный, ""экспресс""\n№1",Москва,"",800,2020-01-01,1\n2,,"Казань",x,,2020-01-01,1\n', encoding="utf-8")
    first, second = sorted(text.load_quoted_csv(spark, str(path), VOYAGE).collect())
    assert first.title == 'Северный, "экспресс"\n№1' and first[3] == "" and first.max_flight_range == 800
    assert second.title is None and second[2] == "Казань" and second.max_flight_range is None


def test_large_quoted_csv_is_read_by_many_tasks(spark, tmp_path):
    """Made-up titles with line breaks, blank lines and quotes, cut into splits of 2,000 bytes."""
    rng = random.Random(1)
    titles = ["".join(rng.choice(['a', 'ж', '"', ",", "\n", "\r\n", "\n\n"]) for _ in range(rng.choice([1, 8, 30]))) for _ in range(900)]
    titles[400] = "long\n" * 2000  # runs through several splits
    cells = ['"' + x.replace('"', '""') + '"' for x in titles]
    with open(tmp_path / "voyages.csv", "w", encoding="utf-8", newline="") as out:
        out.writelines(f'{i},{x},A,B,{i},2020-01-01,1{rng.choice(["", chr(13)])}\n' for i, x in enumerate(cells))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        assert spark.read.text(str(tmp_path / "voyages.csv")).rdd.getNumPartitions() > 10
        got = text.load_quoted_csv(spark, str(tmp_path / "voyages.csv"), VOYAGE).collect()
        lines = text.read_quoted_records(spark, str(tmp_path / "voyages.csv")).orderBy("line_number").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.voyage_id, r.title, r.max_flight_range) for r in got) == [(i, x, i) for i, x in enumerate(titles)]
    starts = [1]
    for x in titles[:-1]:
        starts.append(starts[-1] + 1 + x.count("\n"))
    assert [r.line_number for r in lines] == starts


@pytest.mark.parametrize("line,reason", [('1,5" pipe,A,B,1,2020-01-01,1', "quote"), ('1,"open,A,B,1,2020-01-01,1', "quote"),
                                         ("1,a,A,B,1,2020-01-01", "field_count"), ("1,a,A,B,x,2020-01-01,1", "cast:max_flight_range")])
def test_bad_quoted_csv_loads_nothing(spark, tmp_path, line, reason):
    (tmp_path / "voyages.csv").write_text(f"2,b,A,B,1,2020-01-01,1\n{line}\n3,c,A,B,1,2020-01-01,1\n")
    with pytest.raises(ValueError, match=f"2, '{reason}'"):
        text.load_quoted_csv(spark, str(tmp_path / "voyages.csv"), VOYAGE)


def test_text_mode_escapes(spark, tmp_path):
    # Made-up line: an escaped comma, pairs of backslashes and an escaped line break.
    path = tmp_path / "customers.csv"
    path.write_text("A\\,B,C\\\\,D\\\\\\,E\\\\n,1,2,x\\ny\n", encoding="utf-8")
    spec = SPECS["passenger"]
    row = text.load_column_subset(spark, str(path), spec, spec.column_names[1:]).first()
    assert tuple(row)[1:] == ("A,B", "C\\", "D\\,E\\n", 1, 2, "x\ny")


def test_import_adds_to_the_tables(spark, tmp_path):
    path = tmp_path / "flight.txt"
    path.write_text("901,1,1,100,2021-01-10 10:00:00\n")
    base = golden(spark)
    for i in range(2):  # a repeated import starts from the same tables
        assert [tuple(r) for r in text.import_text_tables(spark, {"flight": str(path)}, SPECS, str(tmp_path / "out"), base).collect()] \
            == [("flight", 1, 0)]
        assert read_snapshot(spark, str(tmp_path / "out")).flight.count() == base.flight.count() + 1


def test_seed_files_fill_the_typed_tables(spark, tmp_path):
    # Made-up seed files of one or two lines each.
    files = tmp_path / "files"
    files.mkdir()
    kinds = {"tinyint": "1", "smallint": "1", "int": "1", "bigint": "1", "date": "2020-01-01", "timestamp_ntz": "2020-01-01 10:00:00"}
    for name, (file_name, has_id, _) in text.SEED_FILES.items():
        columns = SPECS[name].columns[0 if has_id else 1:]
        (files / file_name).write_text(",".join(kinds.get(kind.simpleString(), "a") for _, kind in columns) + "\n")
    database = f"aerobook_seed_{tmp_path.name}".replace("-", "_")
    loaded = text.load_seed_tables(spark, str(files), str(tmp_path / "out"), database=database)
    assert {tuple(r) for r in loaded.collect()} == {(name, 1) for name in text.SEED_FILES}
    for name in SPECS:
        if name in text.SEED_FILES:
            assert spark.table(f"{database}.{name}").count() == 1
            assert spark.table(f"{database}.{name}").schema == SPECS[name].struct
    assert spark.table(f"{database}.ticket").count() == 0


def test_bucketed_write_makes_one_file_per_bucket(spark, tmp_path):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS aerobook_bucket_test LOCATION '{tmp_path}/db'")
    layout.write_bucketed(spark.range(0, 1000, 1, 7).withColumnRenamed("id", "flight_id"), "aerobook_bucket_test.t", str(tmp_path / "t"), buckets=5)
    assert len(list((tmp_path / "t").glob("*.parquet"))) == 5


def test_import_quarantines_bad_lines_with_line_numbers(spark, tmp_path):
    # Made-up extract: a good line, a line missing a field and a line whose id is not a number.
    path = tmp_path / "flight.txt"
    path.write_text("1,1,1,100,2021-01-10 10:00:00\n1,1,100,2021-01-10 10:00:00\nx,1,1,100,2021-01-10 10:00:00.5\n")
    out = str(tmp_path / "out")
    tally = text.import_text_tables(spark, {"flight": str(path)}, SPECS, out).collect()
    assert [tuple(r) for r in tally] == [("flight", 1, 2)]
    bad = sorted((r.line_number, r.reason) for r in spark.read.parquet(f"{out}/quarantine.parquet").collect())
    assert bad == [(2, "field_count"), (3, "cast:flight_id")]


def test_import_numbers_refused_lines_without_shuffling_the_others(spark, tmp_path):
    # Made-up extract in two files, read in many splits; every 500th line has a field too few.
    (tmp_path / "in").mkdir()
    for k, n in enumerate((3000, 1700)):
        (tmp_path / f"in/{k}.txt").write_text("".join(f"{i},1,1" + ",100" * (i % 500 > 0) + ",2021-01-10 10:00:00\n" for i in range(1, n + 1)))
    out = str(tmp_path / "out")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 8192)
    try:
        moved = shuffled_rows(spark, lambda: text.import_text_tables(spark, {"flight": str(tmp_path / "in")}, SPECS, out))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    bad = spark.read.parquet(f"{out}/quarantine.parquet").selectExpr("right(file_path, 5)", "line_number", "raw_line").collect()
    assert sorted(map(tuple, bad)) == [(f"{k}.txt", i, f"{i},1,1,2021-01-10 10:00:00")
                                       for k, n in enumerate((3000, 1700)) for i in range(500, n + 1, 500)]
    assert read_snapshot(spark, out).flight.count() == 4700 - len(bad)
    assert moved < 500


def test_lookup_skips_row_groups_without_the_customer(spark, tmp_path):
    """Ids are even, so an odd one lies between the smallest and largest of every row group but is in none."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS aerobook_lookup_test LOCATION '{tmp_path}/db'")
    rows = spark.range(200_000).selectExpr("id % 100 AS flight_id", "(id * 7919 % 200000) * 2 AS customer_id")
    layout.write_bucketed(rows, "aerobook_lookup_test.t", str(tmp_path / "t"), buckets=4, lookup="customer_id")

    def scanned(customer):
        found = spark.table("aerobook_lookup_test.t").where(F.col("customer_id") == customer)
        plan = found._jdf.queryExecution().executedPlan()
        n = plan.executeCollect().__len__()
        return n, plan.collectLeaves().apply(0).metrics().apply("numOutputRows").value()

    assert scanned(100_001) == (0, 0)
    n, read = scanned(100_000)
    assert n == 1 and read <= 50_000


def test_bucket_count_follows_the_size(spark, sf001, monkeypatch):
    assert layout.files_for(Tables(spark, sf001), "ticket", least=8) == 8
    monkeypatch.setattr(layout, "FILE_BYTES", 1000)
    assert layout.files_for(Tables(spark, sf001), "ticket", least=8) > 8


def test_reports_unchanged_on_bucketed_layout(spark, sf01, tmp_path):
    plain = Tables(spark, sf01)
    db = "aerobook_layout_test"
    layout.bucket_fact_tables(spark, plain, buckets=4, output_dir=str(tmp_path), database=db)
    bucketed = plain.replace(**layout.bucketed_tables(spark, db)._frames)
    for report in (reports.voyage_occupancy, reports.voyage_profit_ranking, reports.voyage_cancellation_rate):
        assert sorted(map(tuple, report(spark, bucketed).collect())) == sorted(map(tuple, report(spark, plain).collect()))
    plan = reports.voyage_occupancy(spark, bucketed)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(flight_id" not in plan


def test_partitioned_layout_keeps_every_row(spark, sf01, tmp_path):
    counts = layout.partition_flights_by_month(spark, sf01, output_dir=str(tmp_path))
    assert counts.agg(F.sum("flight_rows")).first()[0] == Tables(spark, sf01).flight.count()
    res = spark.read.parquet(str(tmp_path / "reservation"))
    assert res.count() == Tables(spark, sf01).reservation.count()


def test_publish_reports_writes_every_report(spark, tmp_path):
    g = golden(spark)
    counts = dict(map(tuple, publishing.publish_reports(spark, g, str(tmp_path)).collect()))
    assert counts == {"voyage_occupancy": 3, "voyage_cancellation_rate": 1, "aircraft_type_profit": 2,
                      "voyage_season_profit": 4, "voyage_profit_ranking": 3}
    first = {name: spark.read.parquet(f"{tmp_path}/{name}").count() for name in publishing.FINISHED_REPORTS}
    publishing.publish_reports(spark, g, str(tmp_path))
    for name, report in publishing.FINISHED_REPORTS.items():
        again = spark.read.parquet(f"{tmp_path}/{name}")
        assert again.count() == first[name] and again.columns == report(spark, g).columns


def test_resume_point_falls_back_on_empty_table(spark):
    assert publishing.resume_point(spark, golden(spark)).first()[0] == dt.datetime(2022, 12, 10, 10, 0)
    empty = golden(spark, flight=[])
    assert publishing.resume_point(spark, empty, as_of="2024-12-31 12:00:00").first()[0] == dt.datetime(2024, 3, 6, 12, 0)


def test_register_passengers_assigns_ids_and_defaults(spark, tmp_path):
    from aerobook.operators.registration import register_passengers
    new = spark.createDataFrame([(2, "B", "Bb", 1, 1), (1, "A", None, 2, 2)],
                                "source_order int, surname string, firstname string, passport_series int, passport_number int")
    got = sorted(map(tuple, register_passengers(spark, golden(spark), new, ["source_order"], str(tmp_path)).collect()))
    assert got == [(4, "A", None, None, 2, 2, None), (5, "B", "Bb", None, 1, 1, None)]


def test_forecast_recovers_a_linear_trend(spark):
    history = spark.createDataFrame([(1, m, 10.0 + 2.0 * m) for m in range(24)] + [(2, m, 5.0) for m in range(24)],
                                    "voyage_id long, month_index int, tickets double")
    got = {(r.voyage_id, r.forecast_month): r.forecast_tickets
           for r in forecasting.forecast_from_history(history, horizon=3).collect()}
    assert got[(1, dt.date(2, 1, 1))] == pytest.approx(10 + 2 * 24)
    assert got[(1, dt.date(2, 3, 1))] == pytest.approx(10 + 2 * 26)
    assert got[(2, dt.date(2, 2, 1))] == pytest.approx(5.0)


def test_forecast_beats_last_value_on_held_out_quarters(spark, sf01):
    history = forecasting.monthly_ticket_counts(Tables(spark, sf01)).toPandas()
    end, errors = history.month_index.max(), []
    for last in (end - 3, end - 6, end - 9):
        known = history[history.month_index <= last]
        forecast = forecasting.forecast_from_history(spark.createDataFrame(known)).toPandas()
        forecast["month_index"] = [d.year * 12 + d.month - 1 for d in forecast.forecast_month]
        both = forecast.merge(history, on=["voyage_id", "month_index"]).merge(
            known[known.month_index == last][["voyage_id", "tickets"]], on="voyage_id", suffixes=("", "_last"))
        errors.append([(both[c] - both.tickets).abs().mean() for c in ("forecast_tickets", "tickets_last")])
    ours, last_value = (sum(x) for x in zip(*errors))
    assert 0 < ours < last_value


def test_risk_scores_are_probabilities_for_open_reservations(spark, sf01):
    scores = forecasting.cancellation_risk_scores(spark, sf01, max_iter=10)
    t = Tables(spark, sf01)
    open_count = t.rows("reservation").where(forecasting.is_open()).count()
    assert scores.count() == open_count
    lo, hi = scores.agg(F.min("cancel_probability"), F.max("cancel_probability")).first()
    assert 0.0 <= lo <= hi <= 1.0


def test_risk_scores_find_customers_who_cancel(spark):
    # Made-up reservations: customers with an odd number cancel nine times out of ten, others one time out of ten.
    rows = [(c * 100 + i, c, i, i < 20 and (i % 10 != 0) == (c % 2 == 1), "not_redeemed" if i >= 20 else "redeemed") for c in range(40) for i in range(25)]
    frame = spark.createDataFrame(rows, "reservation_id long, customer_id long, flight_id long, is_cancelled boolean, state string")
    empty = golden(spark).flight.limit(0)
    types = SPECS["reservation"].struct
    reservation = frame.select(*[(F.col(f.name) if f.name in frame.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in types])
    scores = forecasting.cancellation_risk_scores(spark, Tables(spark, None, {"reservation": reservation, "flight": empty})).collect()
    odd, even = ([r.cancel_probability for r in scores if r.customer_id % 2 == k] for k in (1, 0))
    assert len(scores) == 200 and min(odd) > 0.6 > 0.4 > max(even)


def test_create_tables_makes_typed_empty_tables(spark, tmp_path):
    from aerobook.sources.catalog import create_tables
    names = create_tables(spark, "aerobook_catalog_test", str(tmp_path / "wh"))
    assert len(names) == 8
    ticket = spark.table("aerobook_catalog_test.ticket")
    assert ticket.count() == 0 and ticket.schema == SPECS["ticket"].struct


def test_scale_settings_size_partitions_from_input():
    from aerobook.session import scale_settings
    big = scale_settings(100 * 1024 ** 4, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (128 * 1024 ** 2)
    assert scale_settings(1024, 8)["spark.sql.shuffle.partitions"] == "16"
