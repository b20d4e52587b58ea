"""Hand-worked cases of single business rules. Every row is made up for the tests."""

import datetime as dt

from parlor.operators import bookings as B
from parlor.operators import checkout as K
from parlor.operators import dashboard as D
from parlor.operators import giftcards as G
from parlor.operators import history as H
from parlor.operators import master as M
from parlor.operators import payroll as P
from parlor.operators import supplies as U
from tests.builders import line, money, request, tables, ts, visit


def pay_by_card(vid, *tenders, at="2025-01-20T09:00:00"):
    body = {"payments": [{"method": "GIFT_CARD", "amount": a, "giftCardCode": c} for c, a in tenders]}
    return request("checkout", body, vid, at=at)


def gift_card(cid, balance, **extra):
    return {"id": cid, "code": f"GC-{cid}", "remaining_balance": money(balance), "status": "ACTIVE", **extra}


def test_two_tenders_on_one_card_leave_the_lower_balance(spark):
    visits = [visit(f"v{i}", total=30) for i in range(4)]
    t = tables(spark, gift_cards=[gift_card(f"C{i}", 50 if i else 30) for i in range(4)], appointments=visits,
               appointment_services=[line(f"l{i}", f"v{i}", 30, status="COMPLETED") for i in range(4)],
               api_requests=[pay_by_card(f"v{i}", (f"GC-C{i}", 10), (f"GC-C{i}", 20)) for i in range(4)])
    cards = {r.id: (r.remaining_balance, r.status) for r in K.settle_checkouts(t).tables["gift_cards"].collect()}
    assert cards == {"C0": (money(0), "USED"), **{f"C{i}": (money(20), "ACTIVE") for i in (1, 2, 3)}}


def test_long_chain_of_checkouts_settles(spark):
    n = 200  # each checkout shares one card with the next
    t = tables(spark, gift_cards=[gift_card(f"{i:03}", 15) for i in range(n + 1)],
               appointments=[visit(f"v{i}", total=20) for i in range(n)],
               appointment_services=[line(f"l{i}", f"v{i}", 20, status="COMPLETED") for i in range(n)],
               api_requests=[pay_by_card(f"v{i}", (f"GC-{i:03}", 10), (f"GC-{i + 1:03}", 10)) for i in range(n)])
    settled = K.checkout_appointments(t).collect()
    # The first takes 10 of both cards, so the second finds 5 left, and so on: every other one is paid.
    assert {r.appointment_id for r in settled} == {f"v{i}" for i in range(0, n, 2)}
    assert all((r.payment_status, r.status, r.grand_total) == ("PAID", "COMPLETED", money(20)) for r in settled)


def test_checkout_without_payments_has_total_zero(spark):
    t = tables(spark, appointments=[visit("v", total=5)], api_requests=[request("checkout", {}, "v")])
    assert K.price_checkouts(t).first().tender_total == 0


def test_redemption_returns_cards_and_takes_far_expiry(spark):
    t = tables(spark, gift_cards=[gift_card("c", 50, expires_at=ts("9999-12-31T00:00:00")),
                                  gift_card("d", 9, expires_at=ts("2025-01-01T00:00:00")), gift_card("e", 7)],
               api_requests=[request("redeem_gift_card", {"amount": 10}, "c", at="2025-01-21T09:00:00", rid=1),
                             request("redeem_gift_card", {"amount": 40}, "c", at="2025-01-20T09:00:00", rid=2),
                             request("redeem_gift_card", {"amount": 1}, "d", rid=3)])
    done = G.redeem_gift_cards(t)
    assert {r.request_id: r.reason for r in done.result.collect()} == {1: None, 2: None, 3: "EXPIRED"}
    cards = {r.id: (r.remaining_balance, r.status) for r in done.tables["gift_cards"].collect()}
    assert cards == {"c": (money(0), "USED"), "d": (money(9), "ACTIVE"), "e": (money(7), "ACTIVE")}


def test_average_ticket_is_not_rounded(spark):
    visits = [visit(f"v{i}", total=v) for i, v in enumerate(["100.00", "100.00", "100.01", "0.00"])]
    got = D.day_metrics(tables(spark, appointments=visits), dt.date(2024, 12, 14)).first()
    assert got.average_ticket == 300.01 / 3


def test_search_ranks_newest_first_without_a_phone(spark):
    rows = [{"id": i, "first_name": "Room 12", "last_name": "", "phone_digits": phone, "is_active": True, "created_at": ts(at)}
            for i, phone, at in (("old", "5550001111", "2024-01-01T00:00:00"), ("new", None, "2024-06-01T00:00:00"))]
    t = tables(spark, customers=rows, api_requests=[request("search_customers", {"q": "room 12"})])
    assert [r.customer_id for r in M.search_customers(t).collect()] == ["new", "old"]


def test_white_space_is_a_service_id(spark):
    body = {"appointmentDate": "2025-02-01", "startAt": "2025-02-01T10:00:00Z", "endAt": "2025-02-01T11:00:00Z",
            "participants": [{"customerName": "A", "services": [{"serviceId": " "}]}]}
    t = tables(spark, api_requests=[request("create_booking", body, "b")])
    assert [r.reason for r in B.validate_bookings(t).collect()] == ["UNKNOWN_SERVICE"]


def test_part_of_a_minute_is_no_duration(spark):
    t = tables(spark, api_requests=[request("create_service", {"name": "N", "category": "C", "durationMin": 0.5}, "s")])
    assert [r.reason for r in M.ingest_services(t).result.collect()] == ["INVALID_DURATION"]


def test_reversed_period_claims_nothing(spark):
    day = dt.date(2025, 1, 10)
    t = tables(spark, payroll_periods=[{"id": "p", "start_date": day, "end_date": dt.date(2025, 1, 5), "status": "OPEN",
                                        "created_at": ts("2025-01-01T00:00:00")}],
               service_commissions=[{"id": "c", "appointment_id": "v", "appointment_service_id": "l", "staff_id": "s",
                                     "line_price": money(9), "commission_amount": money(3), "created_at": ts("2025-01-07T09:00:00")}],
               api_requests=[request("generate_payroll", {"payrollPeriodId": "p"})])
    assert P.payroll_state(t).payslips.count() == 0


def test_lines_without_a_sequence_come_last(spark):
    lines = [line(i, "v", appointment_participant_id="p", sequence_no=s, parallel_group=g)
             for i, s, g in (("a", None, 1), ("b", 2, None), ("c", 2, 1), ("d", 1, 5))]
    t = tables(spark, appointments=[visit("v")], appointment_services=lines,
               appointment_participants=[{"id": "p", "appointment_id": "v", "created_at": ts("2024-12-01T08:00:00")}])
    document = B.appointment_documents(t).first()
    assert [s.id for s in document.participants[0].services] == ["d", "c", "b", "a"]


def test_amounts_too_large_for_money_fail_no_job(spark):
    huge = 10 ** 15
    visits = [visit(f"v{i}", total=5) for i in range(3)]
    pay = {"payments": [{"method": "CASH", "amount": 5}]}
    t = tables(spark, appointments=visits,
               appointment_services=[line(f"l{i}", f"v{i}", 5, status="COMPLETED") for i in range(3)],
               api_requests=[request("checkout", {**pay, "tip": huge}, "v0", rid=1),
                             request("checkout", {"tip": huge, "payments": [{"method": "CASH", "amount": huge}]}, "v1", rid=2),
                             request("checkout", pay, "v2", rid=3)])
    assert {r.request_id: r.grand_total for r in K.price_checkouts(t).collect()} == {1: None, 2: None, 3: money(5)}
    assert {(r.request_id, r.reason) for r in K.validate_checkouts(t).collect()} == {
        (1, "TOTAL_MISMATCH"), (2, "TOTAL_MISMATCH")}


def test_staff_with_an_impossible_rate_is_rejected(spark):
    person = {"firstName": "A", "lastName": "B", "phone": "5550001111"}
    t = tables(spark, api_requests=[request("create_staff", {**person, "commissionRate": 1000}, rid=1),
                                    request("create_staff", {**person, "commissionRate": 40}, rid=2)])
    assert {r.request_id: r.reason for r in M.ingest_staff(t).result.collect()} == {1: "INVALID_RATE", 2: None}


def test_staff_with_an_unknown_role_needs_a_valid_one_first(spark):
    t = tables(spark, staff=[{"id": "5550001111", "first_name": "A", "role": "technician"}],
               api_requests=[request("patch_staff", {"color": "red"}, "5550001111", rid=1)])
    assert [tuple(r) for r in M.patch_staff(t).rejects.collect()] == [(1, "INVALID_ROLE")]


def test_customer_cannot_return_to_a_shared_number(spark):
    people = [{"id": i, "first_name": i, "phone": "5550001111", "phone_digits": "5550001111", "is_active": True} for i in "ab"]
    edits = ["5550001111", "5550002222", "5550001111", "5550002222"]
    t = tables(spark, customers=people, api_requests=[
        request("patch_customer", {"phone": p}, "a", rid=k, at=f"2025-01-21T0{k}:00:00") for k, p in enumerate(edits)])
    done = M.patch_customers(t)
    assert [tuple(r) for r in done.rejects.collect()] == [(2, "DUPLICATE_PHONE")]
    assert [(r.customer_id, r.phone_digits) for r in done.result.collect()] == [("a", "5550002222")]


def test_a_blank_is_a_staff_name(spark):
    t = tables(spark, api_requests=[request("create_staff", {"firstName": " ", "lastName": "B", "phone": "5550001111"})])
    assert M.ingest_staff(t).result.first().accepted


def test_cards_issued_in_the_log_are_written_with_what_is_left(spark):
    t = tables(spark, api_requests=[request("redeem_gift_card", {"amount": 5}, "c", rid=1, at="2025-01-20T08:00:00"),
                                    request("issue_gift_card", {"initialBalance": 50}, "c", rid=2, at="2025-01-20T09:00:00"),
                                    request("redeem_gift_card", {"amount": 20}, "c", rid=3, at="2025-01-20T10:00:00")])
    secret = "made up for the test"
    stored = t.replace(gift_cards=G.issue_gift_cards(t, secret).tables["gift_cards"])
    for bundle in (t, stored):  # also once the card is stored, it exists only from its issue time
        done = G.redeem_gift_cards(bundle, secret)
        assert {r.request_id: r.reason for r in done.result.collect()} == {1: "NOT_FOUND", 3: None}
        assert [(r.id, r.remaining_balance) for r in done.tables["gift_cards"].collect()] == [("c", money(30))]


def test_numbers_out_of_range_reject_only_their_request(spark):
    huge = 10 ** 16
    person = {"firstName": "A", "lastName": "B", "phone": "5550001111"}
    service = {"name": "N", "category": "C"}
    booking = {"appointmentDate": "2025-02-01", "startAt": "2025-02-01T10:00:00Z", "endAt": "2025-02-01T11:00:00Z"}

    def booked(line_fields, **more):
        return {**booking, **more, "participants": [{"customerName": "A", "services": [{"serviceId": "s", **line_fields}]}]}

    cases = [("create_customer", M.ingest_customers, {**person, name: huge}, "INVALID_NUMBER")
             for name in ("visitCount", "loyaltyPoints", "totalSpent")]
    cases += [("patch_customer", M.patch_customers, {"visitCount": huge}, "INVALID_NUMBER"),
              ("create_service", M.ingest_services, {**service, "durationMin": huge}, "INVALID_DURATION"),
              ("create_service", M.ingest_services, {**service, "price": huge}, "INVALID_PRICE"),
              ("patch_service", M.patch_services, {"supplyCharge": huge}, "INVALID_SUPPLY_CHARGE"),
              ("create_supply", U.ingest_supplies, {"name": "N", "unit": "U", "costPerUnit": huge}, "INVALID_NUMBER"),
              ("create_booking", B.ingest_bookings, booked({}, discount=huge), "INVALID_NUMBER"),
              ("add_service_line", B.add_service_lines, {"serviceId": "s", "sequenceNo": huge}, "INVALID_NUMBER"),
              ("patch_service_line", B.patch_service_lines, {"price": huge}, "INVALID_AMOUNT"),
              ("patch_service_line", B.patch_service_lines, {"parallelGroup": huge}, "INVALID_NUMBER"),
              ("issue_gift_card", lambda t: G.issue_gift_cards(t, "made up"), {"initialBalance": huge}, "INVALID_AMOUNT"),
              ("redeem_gift_card", G.redeem_gift_cards, {"amount": huge}, "INVALID_AMOUNT")]
    cases += [("create_booking", B.ingest_bookings, booked({name: huge}), "INVALID_NUMBER")
              for name in ("price", "durationMin", "supplyCharge", "sequenceNo", "parallelGroup")]
    for kind, job, body, reason in cases:
        t = tables(spark, customers=[{"id": "x", "first_name": "X"}], services=[{"id": "x"}, {"id": "s", "price": money(1)}],
                   appointments=[visit("v", status="SERVING")], appointment_participants=[{"id": "x", "appointment_id": "v"}],
                   appointment_services=[line("x", "v")], gift_cards=[gift_card("x", 5)],
                   api_requests=[request(kind, body, "x", rid=1)])
        done = job(t)
        done.result.collect()
        assert [tuple(r) for r in done.rejects.collect()] == [(1, reason)], (kind, body)


def test_price_override_is_judged_by_the_price_of_its_time(spark):
    def booking(rid, at, *prices):
        lines = [{"serviceId": "s", **({} if p is None else {"price": p})} for p in prices]
        return request("create_booking", {"appointmentDate": "2025-02-01", "startAt": "2025-02-01T10:00:00Z",
                                          "endAt": "2025-02-01T11:00:00Z",
                                          "participants": [{"customerName": "A", "services": lines}]}, f"b{rid}", at=at, rid=rid, actor="x")

    t = tables(spark, services=[{"id": "s", "name": "N", "price": money(40)}], appointments=[visit("v", status="SERVING")],
               appointment_participants=[{"id": "p", "appointment_id": "v"}], api_requests=[
        booking(1, "2025-01-21T11:00:00", 40), booking(2, "2025-01-21T13:00:00", None, 40), booking(3, "2025-01-23T14:00:00", None),
        request("patch_service", {"price": 48}, "s", at="2025-01-21T12:00:00", received="2025-01-25T12:00:00"),
        request("patch_service", {"price": -1}, "s", at="2025-01-21T12:30:00"),
        request("add_service_line", {"serviceId": "s", "price": 0}, "p", at="2025-01-21T11:30:00", rid=9)])
    got = H.price_overrides(t).orderBy("request_id").collect()
    assert [(r.request_id, r.participant_index, r.line_index, r.booked_by, r.booked_price, r.catalog_price, r.difference)
            for r in got] == [(2, 1, 2, "x", money(40), money(48), money(-8)), (9, 1, 1, None, money(0), money(40), money(-40))]
