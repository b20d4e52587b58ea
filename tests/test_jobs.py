"""Hand-worked cases for the command and report jobs. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from parlor.operators import bookings as B
from parlor.operators import checkout as K
from parlor.operators import commissions as C
from parlor.operators import dashboard as D
from parlor.operators import giftcards as G
from parlor.operators import master as M
from parlor.operators import owner as O
from parlor.operators import payroll as P
from parlor.operators import supplies as U
from tests.builders import line, money, request, tables, ts, visit

DAY = dt.date(2024, 12, 14)
LO, HI = dt.date(2024, 1, 1), dt.date(2024, 12, 31)


def test_normalize_phones(spark):
    t = tables(spark, customers=[
        {"id": "a", "phone": "+1 (555) 123-4567"}, {"id": "b", "phone": "555-1234"},
        {"id": "c", "phone": None}])
    got = {r.customer_id: (r.digits, r.display, r.is_valid)
           for r in M.normalize_phones(t.customers).collect()}
    assert got == {"a": ("5551234567", "(555) 123-4567", True), "b": ("5551234", "5551234", False),
                   "c": ("", "", False)}


def test_recalc_totals_skips_canceled_and_null_status(spark):
    t = tables(spark, appointments=[visit("v", total=999, discount=money(5))],
               appointment_services=[line("l1", "v", 40), line("l2", "v", 25),
                                     line("l3", "v", 10, status="CANCELED"),
                                     line("l4", "v", 7, status=None)])
    r = B.recalc_totals(t).collect()[0]
    assert (r.service_total, r.grand_total, r.changed) == (money(65), money(60), True)


def test_ingest_bookings_counts_canceled_lines(spark):
    svc = {"id": "s", "name": "Gel", "category": "Manicure", "duration_min": 30,
           "price": money(99), "supply_charge": money(1)}
    body = {"appointmentDate": "2025-01-22", "startAt": "2025-01-22T13:00:00Z",
            "endAt": "2025-01-22T14:00:00Z", "discount": 5, "participants": [
                {"customerName": "Ann", "services": [
                    {"serviceId": "s", "price": 40}, {"serviceId": "s", "price": 25},
                    {"serviceId": "s", "price": 10, "status": "CANCELED"}]}]}
    bad = {"appointmentDate": "2025-01-22", "startAt": "x", "endAt": "y",
           "participants": [{"customerName": " ", "services": []}]}
    t = tables(spark, services=[svc], api_requests=[
        request("create_booking", body, "b1"), request("create_booking", bad, "b2")])
    r = B.ingest_bookings(t).result.collect()
    assert [(x.appointment_id, x.service_total, x.grand_total, x.line_count) for x in r] == [
        ("b1", money(75), money(70), 3)]
    assert [(x.booking_id, x.reason) for x in B.validate_bookings(t).collect()] == [("b2", "MISSING_NAME")]
    lines = B.ingest_booking_lines(t).orderBy("line_index").collect()
    assert [x.status for x in lines] == ["SCHEDULED", "SCHEDULED", "CANCELED"]
    assert lines[0].supply_charge_snapshot == money(1)


def test_completion_readiness(spark):
    t = tables(spark, appointments=[visit("none"), visit("done"), visit("open")],
               appointment_services=[line("a", "done", status="CANCELED"), line("b", "done", status="COMPLETED"),
                                     line("c", "open", status="SCHEDULED"), line("d", "open", status=None)])
    got = {r.appointment_id: r.ready for r in B.completion_readiness(t).collect()}
    assert got == {"none": False, "done": True, "open": False}


def test_lifecycle_last_check_in_first_start(spark):
    t = tables(spark, appointments=[visit("v", status="SCHEDULED")], api_requests=[
        request("check_in", target="v", at="2025-01-20T09:00:00"),
        request("start_service", target="v", at="2025-01-20T09:05:00"),
        request("check_in", target="v", at="2025-01-20T09:10:00"),
        request("start_service", target="v", at="2025-01-20T09:15:00"),
        request("complete_appointment", target="v", at="2025-01-20T09:20:00"),
        request("check_in", target="nope", at="2025-01-20T09:30:00")])
    out = B.apply_lifecycle_events(t)
    r = out.result.collect()[0]
    assert r.status == "SERVING"
    assert r.checked_in_at.replace(tzinfo=None) == dt.datetime(2025, 1, 20, 9, 10)
    assert r.actual_start_at.replace(tzinfo=None) == dt.datetime(2025, 1, 20, 9, 5)
    assert sorted(x.reason for x in out.rejects.collect()) == ["NOT_FOUND", "NOT_READY"]


def test_checkout_pricing_and_mismatch(spark):
    t = tables(spark, appointments=[visit("v", total=65, discount=money(5))],
               appointment_services=[line("l", "v", 65, status="COMPLETED")],
               api_requests=[request("checkout", {"payments": [{"method": "card", "amount": 75.35}],
                                                  "tip": 10, "taxRate": 0.0825}, "v")])
    p = K.price_checkouts(t).collect()[0]
    assert (p.tax, p.grand_total, p.tender_total) == (money("5.36"), money("75.36"), money("75.35"))
    assert [r.reason for r in K.validate_checkouts(t).collect()] == ["TOTAL_MISMATCH"]


def test_checkout_rejected_card_tender_changes_nothing(spark):
    cards = [{"id": "A", "code": "GC-AAAA", "remaining_balance": money(50), "status": "ACTIVE"},
             {"id": "B", "code": "GC-BBBB", "remaining_balance": money(10), "status": "ACTIVE"}]
    t = tables(spark, gift_cards=cards,
               appointments=[visit("v1", total=60), visit("v2", total=45)],
               appointment_services=[line("l1", "v1", 60, status="COMPLETED"),
                                     line("l2", "v2", 45, status="COMPLETED")],
               api_requests=[
                   request("checkout", {"payments": [{"method": "GIFT_CARD", "amount": 40, "giftCardCode": "GC-AAAA"},
                                                     {"method": " gift_card ", "amount": 20, "giftCardCode": "GC-BBBB"}]},
                           "v1", at="2025-01-20T09:00:00"),
                   request("checkout", {"payments": [{"method": "GIFT_CARD", "amount": 45, "giftCardCode": "GC-AAAA"}]},
                           "v2", at="2025-01-20T10:00:00")])
    s = K.settle_checkouts(t)
    paid = s.result.collect()
    assert [(r.appointment_id, r.gift_card_id, r.amount) for r in paid] == [("v2", "A", money(45))]
    assert [r.reason for r in s.rejects.collect()] == ["INSUFFICIENT_BALANCE"]
    ledger = s.tables["gift_card_transactions_new"].collect()
    assert [(r.gift_card_id, r.balance_before, r.balance_after) for r in ledger] == [("A", money(50), money(5))]


def test_redemption_is_a_fold_not_a_running_sum(spark):
    t = tables(spark, gift_cards=[{"id": "c", "code": "GC-C", "remaining_balance": money(100),
                                   "status": "ACTIVE"}],
               api_requests=[request("redeem_gift_card", {"amount": a}, "c", at=f"2025-01-20T09:0{i}:00")
                             for i, a in enumerate([60, 50, 40, 1])])
    got = G.redeem_gift_cards(t).result.orderBy("request_id").collect()
    assert [(r.accepted, r.reason, r.status_after) for r in got] == [
        (True, None, "ACTIVE"), (False, "INSUFFICIENT_BALANCE", "ACTIVE"), (True, None, "USED"),
        (False, "NOT_ACTIVE", "USED")]


def test_gift_card_codes_are_unique_and_keyed(spark):
    t = tables(spark, api_requests=[request("issue_gift_card", {"initialBalance": 25}, f"g{i}") for i in range(50)])
    a = {r.gift_card_id: r.code for r in G.assign_gift_card_codes(t, G.issued_cards(t), "s1").collect()}
    b = {r.gift_card_id: r.code for r in G.assign_gift_card_codes(t, G.issued_cards(t), "s2").collect()}
    again = {r.gift_card_id: r.code for r in G.assign_gift_card_codes(t, G.issued_cards(t), "s1").collect()}
    assert len(set(a.values())) == 50 and a == again and a != b
    assert all(c.startswith("GC-") and len(c) == 11 and not set(c[3:]) & set("IO01") for c in a.values())


def test_gift_card_codes_are_drawn_again_when_taken(spark):
    t = tables(spark, gift_cards=[{"id": "old", "code": "GC-0"}], api_requests=[
        request("issue_gift_card", {"initialBalance": 25}, f"g{i}") for i in range(20)])
    # All cards draw one code at each attempt, so every round serves one card.
    rounds = lambda secret: lambda card, attempt: F.concat(F.lit("GC-"), attempt.cast("string"))
    cards = G.issued_cards(t).where("gift_card_id < 'g14'")
    codes = {r.gift_card_id: r.code for r in G.assign_gift_card_codes(t, cards, "s", rounds).collect()}
    assert codes == {card: f"GC-{i + 1}" for i, card in enumerate(sorted(codes))} and len(codes) == 6


def test_gift_card_secret_stays_out_of_plans(spark, capsys):
    t = tables(spark, api_requests=[request("issue_gift_card", {"initialBalance": 25}, "g")])
    drawn = G.issued_cards(t).select(G.code_drawer("made-up-secret")(F.col("gift_card_id"), F.lit(0)))
    drawn.explain("extended")
    assert "codes(" in (plan := capsys.readouterr().out) and "made-up-secret" not in plan


def test_busy_gift_card_is_folded_only_once_it_runs_short(spark, monkeypatch):
    folded = []
    fold = G.sorted_fold
    monkeypatch.setattr(G, "sorted_fold", lambda rows, *args, **more: folded.append(rows) or fold(rows, *args, **more))
    card = {"id": "c", "code": "GC", "remaining_balance": money(100), "status": "ACTIVE"}
    amounts = [1] * 60 + [500, 0] + [30, 20, 5, 5, 1]
    t = tables(spark, gift_cards=[card], api_requests=[
        request("redeem_gift_card", {"amount": a}, "c", at=f"2025-01-20T{9 + i // 20:02d}:{i % 20:02d}:00")
        for i, a in enumerate(amounts)])
    got = [(r.accepted, r.reason, r.balance_after) for r in G.redeem_gift_cards(t).result.orderBy("request_id").collect()]
    short = "INSUFFICIENT_BALANCE"
    assert got == [(True, None, money(99 - i)) for i in range(60)] + [
        (False, short, money(40)), (False, "INVALID_AMOUNT", money(40)), (True, None, money(10)), (False, short, money(10)),
        (True, None, money(5)), (True, None, money(0)), (False, "NOT_ACTIVE", money(0))]
    assert folded[0].count() == 4



def test_commission_half_up_null_rate_and_idempotence(spark):
    staff = [{"id": "s1", "commission_rate": Decimal("50.00")}, {"id": "s2", "commission_rate": None}]
    t = tables(spark, staff=staff,
               appointments=[visit("v", payment_status="PAID")],
               appointment_services=[line("l1", "v", "1.15", status="COMPLETED", assigned_staff_id="s1"),
                                     line("l2", "v", 40, status="COMPLETED", assigned_staff_id="s2"),
                                     line("l3", "v", 40, status="SCHEDULED", assigned_staff_id="s1")],
               api_requests=[request("generate_commissions", {"appointmentId": "v"}),
                             request("generate_commissions", {"appointmentId": "v"})])
    first = C.accrue_commissions(t)
    got = {r.appointment_service_id: r.commission_amount for r in first.result.collect()}
    assert got == {"l1": money("0.58"), "l2": money("0.00")}
    again = C.accrue_commissions(t.replace(service_commissions=first.tables["service_commissions"]))
    assert again.result.count() == 0


def _payroll_tables(spark, extra_requests):
    period = {"id": "p", "start_date": dt.date(2025, 1, 1), "end_date": dt.date(2025, 1, 31),
              "status": "OPEN"}
    comm = {"id": "c1", "appointment_id": "v", "appointment_service_id": "l1", "staff_id": "s",
            "line_price": money(200), "commission_rate": Decimal("50.00"),
            "commission_amount": money(100), "created_at": ts("2025-01-10T12:00:00")}
    reqs = [request("generate_payroll", {"payrollPeriodId": "p"}, at="2025-01-31T07:00:00")]
    return tables(spark, payroll_periods=[period], service_commissions=[comm],
                  api_requests=reqs + extra_requests)


def test_payroll_adjustment_overwrites_all_three(spark):
    t = _payroll_tables(spark, [
        request("adjust_payslip", {"payrollPeriodId": "p", "staffId": "s", "tipAmount": 20, "bonus": 5,
                                   "deduction": 10}, at="2025-01-31T07:10:00"),
        request("adjust_payslip", {"payrollPeriodId": "p", "staffId": "x", "bonus": 1},
                at="2025-01-31T07:15:00")])
    assert P.adjust_payroll(t).result.collect()[0].net_pay == money(115)
    t2 = _payroll_tables(spark, [
        request("adjust_payslip", {"payrollPeriodId": "p", "staffId": "s", "tipAmount": 20, "bonus": 5,
                                   "deduction": 10}, at="2025-01-31T07:10:00"),
        request("adjust_payslip", {"payrollPeriodId": "p", "staffId": "s", "bonus": 7},
                at="2025-01-31T07:20:00"),
        request("mark_period_paid", {"payrollPeriodId": "p"}, at="2025-01-31T08:00:00"),
        request("generate_payroll", {"payrollPeriodId": "p"}, at="2025-01-31T09:00:00")])
    r = P.adjust_payroll(t2).result.collect()[0]
    assert (r.net_pay, r.status) == (money(107), "PAID")
    summary = P.payroll_summary(t2).collect()[0]
    assert (summary.status, summary.staff_count, summary.paid_count) == ("PAID", 1, 1)
    assert sorted(x.reason for x in P.generate_payroll(t2).rejects.collect()) == ["PERIOD_CLOSED"]


def test_supply_forecast_worked_example(spark):
    lo, hi = dt.date(2024, 1, 1), dt.date(2024, 1, 10)
    visits = [visit(f"v{i}", date="2024-01-05") for i in range(10)]
    lines = [line(f"l{i}", f"v{i}", 10, status="COMPLETED", service_id="svc") for i in range(10)]
    reqs = [request("create_supply", {"name": "Polish", "unit": "ml", "costPerUnit": 0.5, "stockOnHand": 44,
                                      "reorderLevel": 5}, "sup", at="2025-01-20T07:00:00"),
            request("upsert_service_supply", {"serviceId": "svc", "supplyId": "sup", "qtyPerService": 2,
                                              "wastePct": 0.10}, at="2025-01-20T07:05:00")]
    t = tables(spark, appointments=visits, appointment_services=lines, api_requests=reqs,
               services=[{"id": "svc", "name": "Gel", "category": "Manicure"}])
    r = U.supply_forecast(t, lo, hi).collect()[0]
    assert (r.used_qty, r.usage_cost, r.days_left, r.is_low_stock) == (
        Decimal("22.00000000"), money(11), Decimal("20.0"), False)


def test_dashboard_worked_examples(spark):
    visits = [visit("a", status="COMPLETED", total=100), visit("b", status="CANCELED", total=50),
              visit("c", status="NO_SHOW", total=30), visit("d", status="SCHEDULED", total=0),
              visit("e", date="2024-12-09", total=7)]
    staff = [{"id": "t1", "role": "TECHNICIAN", "is_active": True},
             {"id": "t2", "role": "TECHNICIAN", "is_active": True},
             {"id": "t3", "role": "STAFF", "is_active": True}]
    lines = [line("l1", "a", 10, duration_min_snapshot=360, assigned_staff_id="t1")]
    cards = [{"id": "g1", "code": "GC-1", "initial_balance": money(50), "status": "ACTIVE",
              "remaining_balance": money(50), "created_at": ts("2024-12-14T10:00:00")},
             {"id": "g2", "code": "GC-2", "initial_balance": money(100), "status": "USED",
              "remaining_balance": money(0), "created_at": ts("2024-12-14T11:00:00")}]
    ledger = [{"id": "x", "gift_card_id": "g2", "transaction_type": "redeem", "amount": money(20),
               "created_at": ts("2024-12-14T12:00:00")}]
    t = tables(spark, appointments=visits, staff=staff, appointment_services=lines, gift_cards=cards,
               gift_card_transactions=ledger)
    s = D.dashboard_summary(t, DAY).collect()[0]
    assert (s.day_revenue, s.week_revenue, s.total_appointments, s.average_ticket) == (
        money(100), money(107), 3, 75.0)
    assert (s.utilization_pct, s.sold, s.redeemed, s.outstanding) == (
        Decimal("37.50"), money(150), money(20), money(50))
    empty = D.dashboard_summary(t, dt.date(2024, 2, 2)).collect()
    assert len(empty) == 1 and empty[0].total_appointments == 0 and empty[0].average_ticket == 0.0
    series = D.dashboard_series(t, dt.date(2024, 12, 1), dt.date(2024, 12, 31)).collect()
    assert len(series) == 31
    assert [tuple(r) for r in series if r.date == DAY] == [tuple(s)]


def test_week_of_a_sunday(spark):
    t = tables(spark, appointments=[visit("a", date="2024-01-01", total=5), visit("b", date="2024-01-08", total=9)])
    r = D.revenue_periods(t, dt.date(2024, 1, 7)).collect()[0]
    assert r.week_revenue == money(5)


def test_retention_and_durations(spark):
    visits = [visit("x0", date="2023-05-01", status="CANCELED"), visit("x1", date="2024-03-01"),
              visit("y1", date="2024-04-01", actual_start_at=ts("2024-04-01T10:00:00"),
                    actual_end_at=ts("2024-04-01T10:30:20")),
              visit("y2", date="2024-04-02", actual_start_at=ts("2024-04-02T10:00:00"),
                    actual_end_at=ts("2024-04-02T10:30:20"))]
    parts = [{"id": "p0", "appointment_id": "x0", "customer_id": "X", "customer_name_snapshot": "X"},
             {"id": "p1", "appointment_id": "x1", "customer_id": "X", "customer_name_snapshot": "X"},
             {"id": "p2", "appointment_id": "y1", "customer_id": "Y", "customer_name_snapshot": "Y"}]
    t = tables(spark, appointments=visits, appointment_participants=parts)
    r = O.customer_retention(t, LO, HI).collect()[0]
    assert (r.served_customers, r.returning_customers, r.retention_rate) == (2, 1, Decimal("50.00"))
    assert O.duration_plan_vs_actual(t, LO, HI).collect()[0].actual_minutes == 61


def test_each_participant_is_credited_the_whole_visit(spark):
    t = tables(spark, appointments=[visit("v", date="2024-03-01", total=100)],
               appointment_participants=[
                   {"id": "p1", "appointment_id": "v", "customer_id": "A", "customer_name_snapshot": "Ann"},
                   {"id": "p2", "appointment_id": "v", "customer_id": "B", "customer_name_snapshot": "Bea"}])
    got = {r.customer_id: r.revenue for r in O.top_customers(t, LO, HI).collect()}
    assert got == {"A": money(100), "B": money(100)}


def test_owner_summary_on_an_empty_range(spark):
    t = tables(spark)
    rows = O.owner_summary(t, LO, HI).collect()
    assert len(rows) == 1 and rows[0].total_appointments == 0 and rows[0].retention_rate == Decimal("0.00")


def test_search_is_literal_and_ranked(spark):
    customers = [
        {"id": "c1", "first_name": "An_na", "last_name": "Lee", "phone_digits": "5550001111", "is_active": True,
         "created_at": ts("2024-01-01T00:00:00")},
        {"id": "c2", "first_name": "Anna", "last_name": "Lee", "phone_digits": "5550001112", "is_active": True,
         "created_at": ts("2024-02-01T00:00:00")},
        {"id": "c3", "first_name": "Bo", "last_name": "Ray", "phone_digits": "5550001111", "is_active": False,
         "created_at": ts("2024-03-01T00:00:00")}]
    reqs = [request("search_customers", {"q": " an_ "}, rid=1), request("search_customers", {"q": "555000111"}, rid=2),
            request("search_customers", {"q": "   "}, rid=3), request("search_customers", {"q": "5550001111"}, rid=4)]
    t = tables(spark, customers=customers, api_requests=reqs)
    got = [(r.request_id, r.rank, r.customer_id) for r in M.search_customers(t).collect()]
    assert got == [(1, 1, "c1"), (2, 1, "c2"), (2, 2, "c1"), (4, 1, "c1")]


def test_ingest_customers_first_claim_wins(spark):
    reqs = [request("create_customer", {"firstName": "A", "lastName": "B", "phone": "555-111-2222"}, "n1",
                    at="2025-01-20T09:00:00"),
            request("create_customer", {"firstName": "C", "lastName": "D", "phone": "(555) 111-2222"}, "n2",
                    at="2025-01-20T09:01:00"),
            request("create_customer", {"firstName": " ", "lastName": "D", "phone": "5553334444"}, "n3",
                    at="2025-01-20T09:02:00"),
            request("create_customer", {"firstName": "E", "lastName": "F", "phone": "1-555-333-4444"}, "n4",
                    at="2025-01-20T09:03:00"),
            request("create_customer", {"firstName": "G", "lastName": "H", "phone": "555-9999"}, "n5",
                    at="2025-01-20T09:04:00")]
    t = tables(spark, customers=[{"id": "old", "phone_digits": "5557778888"}], api_requests=reqs)
    got = {r.request_id: r.reason for r in M.ingest_customers(t).result.collect()}
    ids = sorted(got)
    assert [got[i] for i in ids] == [None, "DUPLICATE_PHONE", "MISSING_NAME", None, "INVALID_PHONE"]


def test_lookup_by_keys_reports_misses(spark):
    from parlor.operators.lookups import participants_with_visit
    t = tables(spark, appointments=[visit("v", status="SERVING", discount=money(3))],
               appointment_participants=[{"id": "p1", "appointment_id": "v", "customer_name_snapshot": "A"}])
    keys = spark.createDataFrame([("p1",), ("p9",)], ["key"])
    out = participants_with_visit(t, keys)
    assert [(r.id, r.appointment_status, r.appointment_discount) for r in out["found"].collect()] == [
        ("p1", "SERVING", money(3))]
    assert [r.key for r in out["missing"].collect()] == ["p9"]


def test_audit_lists_each_broken_rule(spark):
    from parlor.operators.maintenance import audit_constraints
    t = tables(spark,
               staff=[{"id": "s1", "phone_digits": "5550001111"}, {"id": "s2", "phone_digits": "5550001111"}],
               appointments=[visit("v"), visit("v")],
               appointment_services=[line("l1", "v", 5, service_id="ghost", assigned_staff_id="s1"),
                                     line("l2", "v", 5, service_name_snapshot=None)],
               payroll_periods=[{"id": "p", "start_date": dt.date(2025, 2, 1), "end_date": dt.date(2025, 1, 1)}])
    got = {(r.table_name, r.rule, r.row_id) for r in audit_constraints(t).collect()}
    assert ("appointments", "PRIMARY_KEY", "v") in got
    assert ("staff", "UNIQUE:phone_digits", "s1") in got and ("staff", "UNIQUE:phone_digits", "s2") in got
    assert ("appointment_services", "FOREIGN_KEY:service_id", "l1") in got
    assert ("appointment_services", "FOREIGN_KEY:assigned_staff_id", "l1") not in got
    assert ("appointment_services", "NOT_NULL:service_name_snapshot", "l2") in got
    assert ("payroll_periods", "CHECK:end_date", "p") in got


def test_written_outputs_read_back_exactly(spark, tmp_path):
    from parlor.plans.runs import write_outputs
    from parlor.sources.tables import Tables
    reqs = [request("create_customer", {"firstName": "A", "lastName": "B", "phone": "555-111-2222"}, "n1"),
            request("create_customer", {"firstName": "C", "lastName": "D", "phone": None}, "n2")]
    t = tables(spark, api_requests=reqs)
    applied = M.ingest_customers(t)
    paths = write_outputs(applied, str(tmp_path / "run"))
    back = Tables(spark, str(tmp_path / "run" / "tables")).customers
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, applied.tables["customers"].collect()))
    rejects = spark.read.parquet(paths["rejects"]).collect()
    assert [(r.reason,) for r in rejects] == [("MISSING_PHONE",)]


def test_whole_request_log_applies_in_order(spark, small_dir, tmp_path):
    from parlor.plans.runs import apply_request_log
    from parlor.sources.tables import Tables
    before = Tables(spark, small_dir)
    after = apply_request_log(spark, small_dir, str(tmp_path / "log"), "made-up secret for the test")
    accepted = M.ingest_customers(before).result.filter("accepted").count()
    assert after.customers.count() == before.customers.count() + accepted
    assert after.payments.count() >= before.payments.count()
    assert after.appointment_services.count() >= before.appointment_services.count()
    assert after.payroll_staff.count() > 0
    ids = after.appointments.groupBy("id").count().filter("count > 1").count()
    assert ids == 0


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    from parlor.plans import jobs
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        out = []
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            out.append({name: sorted(map(repr, getattr(jobs, name)(spark, small_dir).collect()))
                        for name in ("redeem_gift_cards", "settle_checkouts", "search_customers",
                                     "generate_payroll", "patch_customers")})
        assert out[0] == out[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_series_rows_equal_daily_summaries(spark, small_dir):
    from parlor.sources.tables import Tables
    t = Tables(spark, small_dir)
    series = {r.date: tuple(r) for r in D.dashboard_series(t, LO, HI).collect()}
    assert len(series) == 366
    for d in (dt.date(2024, 1, 1), dt.date(2024, 2, 29), DAY, dt.date(2024, 12, 31)):
        assert tuple(D.dashboard_summary(t, d).collect()[0]) == series[d]


def test_patch_staff_locks_phone_and_rechecks_merged_role(spark):
    staff = [{"id": "5550001111", "first_name": "A", "last_name": "B", "role": "technician"},
             {"id": "5550002222", "first_name": "C", "last_name": "D", "role": "OWNER"}]
    reqs = [request("patch_staff", {"color": "#000"}, "5550001111", at="2025-01-20T09:00:00", rid=1),
            request("patch_staff", {"role": "TECHNICIAN"}, "5550001111", at="2025-01-20T09:01:00", rid=2),
            request("patch_staff", {"color": "#111"}, "5550001111", at="2025-01-20T09:02:00", rid=3),
            request("patch_staff", {"phone": "555-000-9999"}, "5550002222", at="2025-01-20T09:03:00", rid=4),
            request("patch_staff", {"phone": "(555) 000-2222", "email": " "}, "5550002222",
                    at="2025-01-20T09:04:00", rid=5),
            request("patch_staff", {"role": None}, "5550002222", at="2025-01-20T09:05:00", rid=6)]
    out = M.patch_staff(tables(spark, staff=staff, api_requests=reqs))
    assert {r.request_id: r.reason for r in out.rejects.collect()} == {
        1: "INVALID_ROLE", 4: "PHONE_ID_LOCKED", 6: "INVALID_ROLE"}
    got = {r.staff_id: (r.role, r.color, r.phone, r.email, r.patches_applied) for r in out.result.collect()}
    assert got == {"5550001111": ("TECHNICIAN", "#111", None, None, 2),
                   "5550002222": ("OWNER", None, "(555) 000-2222", None, 1)}


def test_patch_services_checks_present_fields_and_keeps_description(spark):
    svc = [{"id": "s", "name": "Gel", "category": "Manicure", "duration_min": 30, "price": money(20),
            "supply_charge": money(1), "description": "keep me", "is_active": True}]
    reqs = [request("patch_service", {"name": " "}, "s", rid=1, at="2025-01-20T09:00:00"),
            request("patch_service", {"isActive": "false"}, "s", rid=2, at="2025-01-20T09:01:00"),
            request("patch_service", {"price": None, "description": None, "name": " Gel X "}, "s", rid=3,
                    at="2025-01-20T09:02:00"),
            request("patch_service", {"durationMin": 0}, "s", rid=4, at="2025-01-20T09:03:00"),
            request("patch_service", {"isActive": False}, "s", rid=5, at="2025-01-20T09:04:00"),
            request("patch_service", {}, "nope", rid=6, at="2025-01-20T09:05:00")]
    out = M.patch_services(tables(spark, services=svc, api_requests=reqs))
    assert {r.request_id: r.reason for r in out.rejects.collect()} == {
        1: "MISSING_NAME", 2: "INVALID_ACTIVE", 4: "INVALID_DURATION", 6: "NOT_FOUND"}
    r = out.result.collect()[0]
    assert (r.request_id, r.name, r.price, r.description, r.is_active) == (5, "Gel X", money(0), "keep me", False)


def test_line_patches_cancel_and_reassign(spark):
    staff = [{"id": "t1", "first_name": "T", "last_name": "One"}]
    visits = [visit("v", total=30, discount=money(0))]
    lines = [line("l1", "v", 10, status="SCHEDULED"), line("l2", "v", 20, status="SCHEDULED")]
    reqs = [request("patch_service_line", {"price": 15, "notes": "  "}, "l1", rid=1, at="2025-01-20T09:00:00"),
            request("patch_service_line", {"durationMin": None}, "l1", rid=2, at="2025-01-20T09:01:00"),
            request("patch_service_line", {"supplyCharge": -1}, "l1", rid=3, at="2025-01-20T09:02:00"),
            request("patch_service_line", {"status": None}, "l1", rid=4, at="2025-01-20T09:03:00"),
            request("cancel_service_line", {}, "l2", rid=5, at="2025-01-20T09:04:00"),
            request("cancel_service_line", {}, "l2", rid=6, at="2025-01-20T09:05:00"),
            request("reassign_service_line", {"assignedStaffId": " t1 ", "assignedStaffName": "T One",
                                              "overrideReason": " "}, "l1", rid=7, at="2025-01-20T09:06:00"),
            request("reassign_service_line", {"assignedStaffId": "t9", "assignedStaffName": "X"}, "l1", rid=8,
                    at="2025-01-20T09:07:00"),
            request("reassign_service_line", {"assignedStaffId": "t1"}, "l1", rid=9, at="2025-01-20T09:08:00")]
    t = tables(spark, staff=staff, appointments=visits, appointment_services=lines, api_requests=reqs)
    patched = B.patch_service_lines(t)
    assert {r.request_id: r.reason for r in patched.rejects.collect()} == {
        2: "INVALID_DURATION", 3: "INVALID_AMOUNT", 4: "INVALID_STATUS"}
    r = patched.result.collect()[0]
    assert (r.line_id, r.price_snapshot, r.notes, r.patches_applied) == ("l1", money(15), None, 1)
    assert patched.tables["appointments"].collect()[0].service_total == money(35)
    canceled = B.cancel_service_lines(t).result.collect()[0]
    assert (canceled.canceled_lines, canceled.service_total) == (1, money(10))
    moved = B.reassign_service_lines(t)
    assert {r.request_id: r.reason for r in moved.rejects.collect()} == {8: "UNKNOWN_STAFF", 9: "MISSING_STAFF_NAME"}
    m = moved.result.collect()[0]
    assert (m.assigned_staff_id, m.override_reason, m.reassignments) == ("t1", None, 1)


def test_bill_of_materials_upsert_keeps_first_creation(spark):
    reqs = [request("create_supply", {"name": "Polish", "unit": "ml"}, "sup", rid=1, at="2025-01-20T07:00:00"),
            request("upsert_service_supply", {"serviceId": "svc", "supplyId": "sup", "qtyPerService": 2,
                                              "note": "x"}, rid=2, at="2025-01-20T08:00:00"),
            request("upsert_service_supply", {"serviceId": "svc", "supplyId": "sup", "wastePct": 0.1}, rid=3,
                    at="2025-01-20T09:00:00"),
            request("upsert_service_supply", {"serviceId": "svc", "supplyId": "nope"}, rid=4,
                    at="2025-01-20T10:00:00"),
            request("upsert_service_supply", {"serviceId": "ghost", "supplyId": "sup"}, rid=5,
                    at="2025-01-20T11:00:00")]
    t = tables(spark, services=[{"id": "svc", "name": "Gel", "category": "Manicure"}], api_requests=reqs)
    out = U.upsert_service_supplies(t)
    assert {r.request_id: r.reason for r in out.rejects.collect()} == {4: "UNKNOWN_SUPPLY", 5: "UNKNOWN_SERVICE"}
    r = out.result.collect()[0]
    assert (r.qty_per_service, r.waste_pct, r.note) == (Decimal("0.0000"), Decimal("0.1000"), None)
    assert r.created_at.replace(tzinfo=None) == dt.datetime(2025, 1, 20, 8) and r.updated_at.hour == 9


def test_audit_agrees_with_reference_sql_on_broken_rows(spark, tmp_path):
    from parlor.operators import sql
    from parlor.operators.maintenance import audit_constraints
    from tests.builders import write_tables
    from tests.compare import assert_same
    t = tables(spark,
               staff=[{"id": "s1", "phone_digits": "5550001111"}, {"id": "s2", "phone_digits": "5550001111"}],
               appointments=[visit("v"), visit("v")],
               appointment_services=[line("l1", "v", 5, service_id="ghost", assigned_staff_id="s1"),
                                     line("l2", "v", 5, service_name_snapshot=None)],
               payroll_periods=[{"id": "p", "start_date": dt.date(2025, 2, 1), "end_date": dt.date(2025, 1, 1)}])
    folder = write_tables(spark, str(tmp_path / "broken"), t)
    from parlor.sources.tables import Tables
    assert_same(audit_constraints(Tables(spark, folder)), duck_folder(folder), sql.statement("audit_constraints"))


def duck_folder(folder):
    import duckdb
    import os
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}/*.parquet')")
    return con


def test_days_and_hours_are_utc_whatever_the_session_zone(spark, small_dir):
    from parlor.plans import jobs
    names = ("peak_hours", "payment_methods", "owner_summary", "gift_card_day", "day_metrics", "generate_payroll")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = {n: sorted(map(repr, getattr(jobs, n)(spark, small_dir).collect())) for n in names}
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        other = {n: sorted(map(repr, getattr(jobs, n)(spark, small_dir).collect())) for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert {n: len(v) for n, v in utc.items()} == {n: len(v) for n, v in other.items()}
    for n in ("peak_hours", "payment_methods", "day_metrics"):
        assert utc[n] == other[n], n


def test_visit_documents_order_participants_and_lines(spark):
    parts = [{"id": "p2", "appointment_id": "v", "customer_name_snapshot": "B", "position_no": 2,
              "created_at": ts("2024-01-01T00:00:00")},
             {"id": "p0", "appointment_id": "v", "customer_name_snapshot": "N", "position_no": None,
              "created_at": ts("2024-01-01T00:00:00")},
             {"id": "p1", "appointment_id": "v", "customer_name_snapshot": "A", "position_no": 1,
              "created_at": ts("2024-01-02T00:00:00")}]
    lines = [line("b", "v", 1, appointment_participant_id="p1", sequence_no=2, parallel_group=1),
             line("a", "v", 1, appointment_participant_id="p1", sequence_no=1, parallel_group=1, status="CANCELED"),
             line("x", "v", 1, appointment_participant_id=None)]
    t = tables(spark, appointments=[visit("v"), visit("w")], appointment_participants=parts,
               appointment_services=lines)
    docs = {r.appointment_id: r for r in B.appointment_documents(t).collect()}
    assert [p.id for p in docs["v"].participants] == ["p1", "p2", "p0"]
    assert [s.id for s in docs["v"].participants[0].services] == ["a", "b"]
    assert docs["w"].participants == []
