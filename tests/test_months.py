"""The month store: what a load changes, what it leaves alone and what a second load does. All rows are made up."""

import datetime as dt
import os

from parlor.operators import months
from tests.builders import line, money, request, tables, ts, visit


def booking(date, people=1, services=2):
    return {"appointmentDate": date, "startAt": f"{date}T10:00:00Z", "endAt": f"{date}T11:00:00Z", "participants": [
        {"customerName": f"Guest {i}", "services": [{"serviceId": "s"}] * services} for i in range(people)]}


def bundle(spark):
    service = {"id": "s", "name": "Gel", "category": "Nails", "duration_min": 30, "price": money(20), "supply_charge": money(1)}
    people = [{"id": f"p-{v}", "appointment_id": v, "customer_name_snapshot": "Guest"} for v in ("jan", "feb", "gone")]
    return tables(
        spark, services=[service], appointment_participants=people,
        appointments=[visit("jan", "2025-01-10", "SCHEDULED"), visit("feb", "2025-02-10", "SCHEDULED"),
                      visit("undated", appointment_date=None)],
        appointment_services=[line("l-jan", "jan"), line("l-feb", "feb")],
        api_requests=[
            request("check_in", target="jan", at="2025-01-10T09:55:00"),
            request("start_service", target="jan", at="2025-01-10T10:05:00"),
            request("complete_appointment", target="feb", at="2025-02-10T11:00:00"),  # its line is unfinished
            request("create_booking", booking("2025-03-05"), "new", at="2025-01-12T09:00:00"),
            request("create_booking", booking("2025-02-06", 3), "new", at="2025-01-12T10:00:00"),
            request("create_booking", booking("2025-03-07"), "jan"), request("create_booking", booking("2025-03-07"), None),
            request("create_booking", booking("someday"), "vague"),
            request("check_in", target="new", at="2025-03-05T09:00:00")])


def files(folder):
    return {os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def rows(spark, folder):
    return {name: sorted(map(repr, df.collect())) for name, df in months.read_store(spark, folder).items()}


def test_load_rewrites_changed_months_only(spark, tmp_path):
    t, folder = bundle(spark), str(tmp_path / "store")
    months.create_store(t, folder)
    before = files(folder)
    report = {(r.table_name, r.month and r.month.month): tuple(r)[2:] for r in months.load_requests(t, folder).collect()}
    assert report == {
        ("appointments", 1): (1, 0, 1, True), ("appointments", 2): (1, 0, 0, False), ("appointments", 3): (1, 1, 0, True),
        ("appointments", None): (2, 1, 0, True),
        ("appointment_participants", 1): (1, 0, 0, False), ("appointment_participants", 2): (1, 0, 0, False),
        ("appointment_participants", 3): (1, 1, 0, True), ("appointment_participants", None): (2, 1, 0, True),
        ("appointment_services", 1): (1, 0, 0, False), ("appointment_services", 2): (1, 0, 0, False),
        ("appointment_services", 3): (2, 2, 0, True), ("appointment_services", None): (2, 2, 0, True)}
    replaced = {path for path in before - files(folder)}
    assert {os.path.relpath(os.path.dirname(path), folder) for path in replaced} == {
        "appointments/month=2025-01-01", "appointments/month=__HIVE_DEFAULT_PARTITION__",
        "appointment_participants/month=__HIVE_DEFAULT_PARTITION__"}

    visits = {r.id: r for r in months.read_store(spark, folder)["appointments"].collect()}
    jan, new = visits["jan"], visits["new"]
    assert (jan.status, jan.updated_at) == ("SERVING", ts("2025-01-10T10:05:00").replace(tzinfo=None))
    assert (new.status, new.service_total, new.appointment_date) == ("SCHEDULED", money(40), dt.date(2025, 3, 5))
    assert new.created_at == new.updated_at == ts("2025-01-12T09:00:00").replace(tzinfo=None)

    stored = rows(spark, folder)
    again = months.load_requests(t, folder).collect()
    assert rows(spark, folder) == stored and sum(r.added for r in again) == 0


def test_load_cut_short_can_be_run_again(spark, tmp_path):
    t, whole, cut = bundle(spark), str(tmp_path / "whole"), str(tmp_path / "cut")
    months.create_store(t, whole)
    months.load_requests(t, whole)
    # As if the load had ended before it wrote the visits.
    months.create_store(t, cut)
    loaded = months.read_store(spark, whole)
    for table in months.CHILDREN:
        months.write_months(loaded[table], f"{cut}/{table}")
    months.load_requests(t, cut)
    assert rows(spark, cut) == rows(spark, whole)


def test_later_log_updates_visits_of_an_earlier_one(spark, tmp_path):
    t, folder = bundle(spark), str(tmp_path / "store")
    months.create_store(t, folder)
    months.load_requests(t, folder)
    later = tables(spark, api_requests=[request("check_in", target="new", at="2025-03-05T09:30:00")])
    found = {(r.table_name, r.month and r.month.month) for r in months.load_requests(later, folder).collect() if r.rewritten}
    assert found == {("appointments", 3)}


def test_empty_tables(spark, tmp_path):
    folder = str(tmp_path / "store")
    months.create_store(tables(spark), folder)
    assert months.load_requests(tables(spark), folder).count() == 0
