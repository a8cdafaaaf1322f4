"""Plan shape: one scan per fact table where promised, pushed filters, pruned columns, no Python."""

import contextlib
import io
import re

import pytest

from aerobook.plans import audits, customers, operations, reports
from aerobook.tables import Tables

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def scans_of(plan: str, table: str) -> int:
    return len(re.findall(rf"Location: InMemoryFileIndex \[[^\]]*/{table}\.parquet\]", plan))


@pytest.fixture(scope="module")
def t(spark, sf01):
    return Tables(spark, sf01)


JOBS = [reports.voyage_occupancy, reports.voyage_cancellation_rate, reports.aircraft_type_profit,
        reports.voyage_season_profit, reports.voyage_profit_ranking, reports.monthly_voyage_occupancy,
        reports.flight_cancellation_rate, operations.free_seats_per_flight, operations.unsold_flights,
        customers.customer_travel_summary, customers.daily_ticket_sales, customers.booking_lead_time,
        audits.double_sold_seats, audits.reservation_ticket_mismatch]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_window(spark, t, job):
    plan = plan_text(job(spark, t))
    assert not any(op in plan for op in PYTHON_OPERATORS)
    assert "Window " not in plan


def test_cancellation_report_scans_reservations_once(spark, t):
    assert scans_of(plan_text(reports.voyage_cancellation_rate(spark, t)), "reservation") == 1


def test_season_report_scans_flights_once(spark, t):
    assert scans_of(plan_text(reports.voyage_season_profit(spark, t)), "flight") == 1


def test_filters_reach_the_scan(spark, t):
    plan = plan_text(audits.unticketed_redemptions(spark, t))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(state,redeemed\)", plan)


def test_occupancy_reads_only_needed_ticket_columns(spark, t):
    plan = plan_text(reports.voyage_occupancy(spark, t))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    ticket = [s for s in schemas if "ticket_id" in s]
    assert ticket and all("bought_at" not in s and "place" not in s for s in ticket)


def test_top_customers_window_runs_after_the_limit(spark, t):
    plan = plan_text(customers.top_customers_by_tickets(spark, t))
    assert plan.index("Window") < plan.index("TakeOrderedAndProject")
