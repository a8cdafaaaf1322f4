"""Bulk booking operations: returns, cancellations, ticket issues, group
purchases and reschedules, applied to a whole log of requests at once.

Each operation is a function from a snapshot and the booking_request log to
the next snapshot plus a status per request (0 accepted, -1 rejected).
Requests of one batch all see the input snapshot, so the result does not
depend on their order except where ids are handed out (request_id order)
or several reschedules name one flight (highest request_id wins). Request
keys are deduplicated before they meet the tables, so repeated requests
cannot multiply rows, and every flag change is an OR, so applying a batch
twice changes nothing further.

Payloads are parsed with ``from_json`` into text fields: a field counts as
an integer when it is a JSON integer or a string of an optional minus and
digits. Malformed JSON, single quotes, fractions and missing required
fields reject the request, never the batch.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerobook.functions.expressions import stamp_date
from aerobook.operators.ids import assign_ids
from aerobook.schema import SPECS, TICKET
from aerobook.session import new_run_dir
from aerobook.sources.snapshots import SnapshotWriter
from aerobook.tables import Tables

INTEGER_TEXT = r"^-?[0-9]+\z"


def requests_of(t: Tables, op: str | None = None) -> DataFrame:
    """The booking_request rows of one operation (``op`` compared exactly)."""
    req = t.booking_request
    return req if op is None else req.where(F.col("op") == F.lit(op))


def _json_fields(text: Column, fields: list[str]) -> Column:
    """Strict parse of a JSON object into text fields plus a ``_bad`` marker."""
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields]
                          + [T.StructField("_bad", T.StringType())])
    return F.from_json(text, schema, {"allowSingleQuotes": "false", "mode": "PERMISSIVE",
                                      "columnNameOfCorruptRecord": "_bad",
                                      "allowNonNumericNumbers": "false"})


def _is_object(text: Column, parsed: Column) -> Column:
    """Whether the text is one JSON object and nothing else.

    The parser stops after the first value. Inside brackets a stray ``}`` after it is an error, and
    inside braces a stray ``]``, so text that passes both has nothing behind its object.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    alone = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", strict)) == 1
    field = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string, _bad string",
                        strict | {"columnNameOfCorruptRecord": "_bad"})
    return F.coalesce(parsed.isNotNull() & parsed["_bad"].isNull() & alone & field["_bad"].isNull()
                      & text.rlike(r"^\s*\{"), F.lit(False))


def _as_int(value: Column, type_name: str) -> Column:
    """A text field as an integer type; null unless it is an optional minus and digits."""
    return F.when(value.rlike(INTEGER_TEXT), value.try_cast(type_name))


def _flag_ids(ids: DataFrame, column: str, flag: str) -> DataFrame:
    return ids.select(F.col(column).alias("_key")).where(F.col("_key").isNotNull()).distinct() \
        .withColumn(flag, F.lit(True))


def _set_flag(rows: DataFrame, key: str, ids: DataFrame, column: str) -> DataFrame:
    """OR-in ``column`` for rows whose ``key`` is among ``ids``."""
    marked = rows.join(ids, rows[key] == ids["_key"], "left")
    return marked.withColumn(column, F.col(column) | F.coalesce(F.col("_hit"), F.lit(False))) \
        .drop("_key", "_hit")


# ---- returns and cancellations -------------------------------------------------


def returned_tickets(t: Tables, req: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(next ticket rows, reservation ids to cancel) for return requests."""
    ids = _flag_ids(req.where(F.col("op") == "return_ticket"), "ticket_id", "_hit")
    tickets = _set_flag(t.rows("ticket"), "ticket_id", ids, "is_returned")
    hit = t.ticket.select("ticket_id", "reservation_id").join(ids, F.col("ticket_id") == F.col("_key"), "left_semi")
    return tickets, hit.select(F.col("reservation_id").alias("_key")).where(F.col("_key").isNotNull())


def cancelled_reservations(t: Tables, req: DataFrame, also: DataFrame | None = None) -> DataFrame:
    """Next reservation rows: cancel requested ids and ``also`` (ids in ``_key``)."""
    ids = req.where(F.col("op") == "cancel_reservation").select(F.col("reservation_id").alias("_key"))
    if also is not None:
        ids = ids.unionByName(also)
    ids = ids.where(F.col("_key").isNotNull()).distinct().withColumn("_hit", F.lit(True))
    return _set_flag(t.rows("reservation"), "reservation_id", ids, "is_cancelled")


def rescheduled_flights(t: Tables, req: DataFrame) -> DataFrame:
    """Next flight rows: the accepted request with the highest request_id per flight wins."""
    accepted = req.where((F.col("op") == "reschedule_flight") & F.col("flight_id").isNotNull()
                         & F.col("new_departure").isNotNull())
    latest = accepted.groupBy(F.col("flight_id").alias("_key")).agg(
        F.max_by("new_departure", "request_id").alias("_new"))
    flights = t.rows("flight")
    return (flights.join(latest, flights["flight_id"] == latest["_key"], "left")
            .withColumn("departure_datetime", F.coalesce("_new", "departure_datetime"))
            .drop("_key", "_new"))


# ---- ticket issuing ------------------------------------------------------------


def _exists(df: DataFrame, column: str, parent: DataFrame, parent_key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``column`` names an existing parent row.

    The distinct requested keys meet the parent in an inner join, where the
    adaptive planner can broadcast the (usually small) key side and stream
    the parent table past it; only the found keys return to the requests.
    """
    keys = df.select(F.col(column).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    found = (parent.select(F.col(parent_key).alias("_pk")).join(keys, "_pk").distinct()
             .withColumn(flag, F.lit(True)))
    return (df.join(found, df[column] == found["_pk"], "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))).drop("_pk"))


def single_ticket_candidates(t: Tables, req: DataFrame) -> DataFrame:
    """One candidate ticket per issue_ticket request, with ``valid``.

    Columns: request_id, pos (0), customer_id, flight_id, reservation_id,
    place, valid.
    """
    parsed = _json_fields(F.col("payload"), ["customer_id", "flight_id", "reservation_id", "place"])
    rows = (req.where(F.col("op") == "issue_ticket")
            .select("request_id", F.col("payload"), parsed.alias("j"))
            .select("request_id", _is_object(F.col("payload"), F.col("j")).alias("is_object"),
                    _as_int(F.col("j.customer_id"), "bigint").alias("customer_id"),
                    _as_int(F.col("j.flight_id"), "bigint").alias("flight_id"),
                    _as_int(F.col("j.reservation_id"), "bigint").alias("reservation_id"),
                    _as_int(F.col("j.place"), "int").alias("place"),
                    F.col("j.reservation_id").isNull().alias("no_reservation")))
    rows = _exists(rows, "customer_id", t.passenger, "customer_id", "_c")
    rows = _exists(rows, "flight_id", t.flight, "flight_id", "_f")
    rows = _exists(rows, "reservation_id", t.reservation, "reservation_id", "_r")
    valid = (F.coalesce(F.col("is_object"), F.lit(False)) & F.col("_c") & F.col("_f")
             & F.col("place").isNotNull() & (F.col("no_reservation") | F.col("_r")))
    return rows.select("request_id", F.lit(0).alias("pos"), "customer_id", "flight_id",
                       "reservation_id", "place", valid.alias("valid"))


def group_ticket_candidates(t: Tables, req: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(candidate tickets of accepted buy_group requests, status per request).

    A request is accepted when its array and customer are present, the
    customer exists, and every element is a strict JSON object whose
    flight_id (an existing flight) and place are integers. An empty array is
    accepted and adds nothing; any failing element rejects the whole group.
    """
    groups = req.where(F.col("op") == "buy_group").select("request_id", "customer_id", "tickets")
    groups = _exists(groups, "customer_id", t.passenger, "customer_id", "_c")
    parsed = _json_fields(F.col("element"), ["flight_id", "place"])
    elements = (groups.select("request_id", "customer_id", F.posexplode("tickets").alias("pos", "element"))
                .select("request_id", "customer_id", "pos", F.col("element"), parsed.alias("j"))
                .select("request_id", "customer_id", "pos",
                        _is_object(F.col("element"), F.col("j")).alias("is_object"),
                        _as_int(F.col("j.flight_id"), "bigint").alias("flight_id"),
                        _as_int(F.col("j.place"), "int").alias("place")))
    elements = _exists(elements, "flight_id", t.flight, "flight_id", "_f")
    element_ok = F.coalesce(F.col("is_object"), F.lit(False)) & F.col("_f") & F.col("place").isNotNull()
    bad_groups = elements.where(~element_ok).select(F.col("request_id").alias("_bad_req")).distinct()
    status = (groups.join(bad_groups, groups["request_id"] == bad_groups["_bad_req"], "left")
              .select("request_id",
                      F.when(F.col("tickets").isNotNull() & F.col("customer_id").isNotNull() & F.col("_c")
                             & F.col("_bad_req").isNull(), F.lit(0)).otherwise(F.lit(-1)).alias("status"),
                      F.size("tickets").alias("n")))
    status = status.select("request_id", "status",
                           F.when(F.col("status") == 0, F.col("n")).otherwise(F.lit(0)).cast("int").alias("tickets_added"))
    accepted = status.where(F.col("status") == 0).select("request_id")
    tickets = (elements.join(accepted, "request_id", "left_semi")
               .select("request_id", "pos", "customer_id", "flight_id",
                       F.lit(None).cast("bigint").alias("reservation_id"), "place", F.lit(True).alias("valid")))
    return tickets, status


def number_new_tickets(t: Tables, accepted: DataFrame, as_of=None) -> DataFrame:
    """Give accepted candidates consecutive ticket ids above the largest existing one,
    in (request_id, pos) order, dated ``as_of`` and not returned."""
    numbered = assign_ids(accepted, ["request_id", "pos"], "ticket_id", start=t.top_id("ticket"))
    return numbered.select("request_id", "pos", "ticket_id", "customer_id", "flight_id", "reservation_id",
                           "place", stamp_date(as_of).alias("bought_at"), F.lit(False).alias("is_returned"))


# ---- jobs ----------------------------------------------------------------------


def _writer(spark, t: Tables, job: str, output_dir: str | None) -> SnapshotWriter:
    return SnapshotWriter(spark, t, output_dir or new_run_dir(spark, job))


def _flagged(t: Tables, name: str, ids: DataFrame, flag: str) -> DataFrame:
    """The rows of a table with an id in ``_key``, with ``flag`` set; the few ids pick them during one scan."""
    hit = t[name].join(ids, F.col(SPECS[name].id_column) == F.col("_key"), "left_semi")
    return hit.distinct().withColumn(flag, F.lit(True))


def return_tickets(spark, source, output_dir: str | None = None) -> DataFrame:
    """Mark requested tickets returned and cancel their reservations.

    Writes just the changed tickets and reservations and commits both together
    (the snapshot becomes visible only after both writes). Returns the next
    ticket table. A ticket without a reservation changes only itself;
    reservation states are untouched.
    """
    t = Tables.of(spark, source)
    w = _writer(spark, t, "return_tickets", output_dir)
    path = w.change("ticket", _flagged(t, "ticket", _flag_ids(requests_of(t, "return_ticket"), "ticket_id", "_hit"), "is_returned"))
    cancel = spark.read.schema(TICKET.struct).parquet(path).select(F.col("reservation_id").alias("_key"))
    w.change("reservation", _flagged(t, "reservation", cancel, "is_cancelled"))
    return w.commit().rows("ticket")


def cancel_reservations(spark, source, output_dir: str | None = None) -> DataFrame:
    """Cancel requested reservations; status 0 for every request.

    Unknown ids change nothing and still return 0: a status reports only
    errors, and cancelling nothing is none. Tickets and states are untouched. Writes just the
    cancelled reservations, with statuses beside them, and returns the next reservation table.
    """
    t = Tables.of(spark, source)
    req = requests_of(t, "cancel_reservation")
    w = _writer(spark, t, "cancel_reservations", output_dir)
    w.change("reservation", _flagged(t, "reservation", _flag_ids(req, "reservation_id", "_hit"), "is_cancelled"))
    w.write_side("status", req.select("request_id", F.lit(0).alias("status")))
    return w.commit().rows("reservation")


def _write_issued(w: SnapshotWriter, t: Tables, accepted: DataFrame, as_of) -> DataFrame:
    """Number accepted candidates, keep them with their request ids, append them to ticket."""
    issued_path = w.write_side("issued", number_new_tickets(t, accepted, as_of))
    issued = w.spark.read.parquet(issued_path)
    w.append("ticket", issued)
    return issued


def issue_tickets(spark, source, as_of=None, output_dir: str | None = None) -> DataFrame:
    """Issue one ticket per valid issue_ticket request; status and ticket per request.

    Payment, seat freedom and repeated requests are not checked. New ids
    follow the largest existing ticket_id in request_id order; tickets are
    dated ``as_of`` (today by default). Accepted tickets are appended to the
    ticket table of the next snapshot. Rejected requests get -1 and nulls.
    """
    t = Tables.of(spark, source)
    candidates = single_ticket_candidates(t, requests_of(t, "issue_ticket"))
    w = _writer(spark, t, "issue_tickets", output_dir)
    issued = _write_issued(w, t, candidates.where("valid"), as_of)
    w.commit()
    cols = TICKET.column_names
    return (candidates.select("request_id").join(issued.drop("pos"), "request_id", "left")
            .select("request_id", F.when(F.col("ticket_id").isNotNull(), F.lit(0)).otherwise(F.lit(-1))
                    .alias("status"), *cols))


def issue_ticket_groups(spark, source, as_of=None, output_dir: str | None = None) -> DataFrame:
    """Buy each buy_group request's seats all or nothing; status and count per request.

    Tickets of accepted groups get the request's customer, a null
    reservation and consecutive ids in (request_id, array position) order.
    Repeated seats are not checked.
    """
    t = Tables.of(spark, source)
    tickets, status = group_ticket_candidates(t, requests_of(t, "buy_group"))
    w = _writer(spark, t, "issue_ticket_groups", output_dir)
    _write_issued(w, t, tickets, as_of)
    w.write_side("status", status)
    w.commit()
    return spark.read.parquet(f"{w.out}/status.parquet")


def reschedule_flights(spark, source, output_dir: str | None = None) -> DataFrame:
    """Move flights to the new departure of their latest valid reschedule request.

    Requests without a flight or a new time are rejected; unknown flights
    change nothing. Returns the next flight table.
    """
    t = Tables.of(spark, source)
    w = _writer(spark, t, "reschedule_flights", output_dir)
    w.replace("flight", rescheduled_flights(t, requests_of(t, "reschedule_flight")))
    return w.commit().flight


def affected_customers(spark, source) -> DataFrame:
    """Ticket and reservation holders of every flight with an accepted reschedule request.

    Returned tickets and cancelled or expired reservations count; null
    customers give no row. Holder pairs are made distinct map-side before
    they meet the (small) set of rescheduled flights.
    """
    t = Tables.of(spark, source)
    scope = (requests_of(t, "reschedule_flight")
             .where(F.col("flight_id").isNotNull() & F.col("new_departure").isNotNull())
             .select("flight_id").distinct())
    holders = (t.ticket.select("flight_id", "customer_id").distinct()
               .unionByName(t.reservation.select("flight_id", "customer_id").distinct())
               .where(F.col("customer_id").isNotNull()))
    return holders.join(scope, "flight_id", "left_semi").distinct()


AFFECTED_CUSTOMERS_SQL = """
WITH s AS (SELECT DISTINCT flight_id FROM booking_request
           WHERE op = 'reschedule_flight' AND flight_id IS NOT NULL AND new_departure IS NOT NULL)
SELECT DISTINCT flight_id, customer_id FROM (
  SELECT flight_id, customer_id FROM ticket UNION ALL SELECT flight_id, customer_id FROM reservation)
WHERE customer_id IS NOT NULL AND flight_id IN (SELECT flight_id FROM s)
"""


def request_statuses(t: Tables, req: DataFrame, single: DataFrame, group_status: DataFrame) -> DataFrame:
    """One status per request of the log, op as stored."""
    single_status = single.select("request_id", F.when(F.col("valid"), F.lit(0)).otherwise(F.lit(-1)).alias("s1"))
    groups = group_status.select("request_id", F.col("status").alias("s2"))
    reschedule_ok = F.col("flight_id").isNotNull() & F.col("new_departure").isNotNull()
    joined = req.join(single_status, "request_id", "left").join(groups, "request_id", "left")
    status = (F.when(F.col("op").isin("return_ticket", "cancel_reservation"), F.lit(0))
              .when(F.col("op") == "issue_ticket", F.col("s1"))
              .when(F.col("op") == "buy_group", F.col("s2"))
              .when(F.col("op") == "reschedule_flight", F.when(reschedule_ok, F.lit(0)).otherwise(F.lit(-1)))
              .otherwise(F.lit(-1)))
    return joined.select("request_id", "op", status.cast("int").alias("status"))


def apply_requests(spark, t: Tables, req: DataFrame, out: str, as_of=None) -> Tables:
    """Apply a request log to snapshot ``t``; write and commit the next snapshot in ``out``.

    Every request sees ``t``: returns and cancellations never touch tickets
    issued in the same batch. Issued tickets of both issuing operations take
    ids from one sequence in (request_id, position) order. Statuses are
    written to ``<out>/status.parquet``.
    """
    single = single_ticket_candidates(t, req)
    group_tickets, group_status = group_ticket_candidates(t, req)
    w = SnapshotWriter(spark, t, out)
    w.write_side("status", request_statuses(t, req, single, group_status))
    tickets, cancel = returned_tickets(t, req)
    w.replace("ticket", tickets, same_ids=True)
    w.replace("reservation", cancelled_reservations(t, req, also=cancel))
    w.replace("flight", rescheduled_flights(t, req))
    accepted = single.where("valid").unionByName(group_tickets)
    _write_issued(w, t, accepted, as_of)
    return w.commit()


def apply_booking_requests(spark, source, as_of=None, output_dir: str | None = None) -> DataFrame:
    """Apply the whole booking request log in one batch; one status per request.

    Writes the next ticket, reservation and flight tables, with issued
    tickets appended, and commits them together. The result is a pure
    function of the input snapshot and log, so rerunning after a stop
    rewrites the same snapshot and statuses and applies nothing twice.
    """
    t = Tables.of(spark, source)
    out = output_dir or new_run_dir(spark, "apply_booking_requests")
    apply_requests(spark, t, t.booking_request, out, as_of)
    return spark.read.parquet(f"{out}/status.parquet")
