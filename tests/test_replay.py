"""The request log replayed in order: interleaved kinds by hand, and single kinds against their own jobs.

All requests are made up for the tests.
"""

import pytest

from parlor.operators import bookings as B
from parlor.operators import checkout as K
from parlor.operators import commissions as C
from parlor.operators.replay import replay_requests
from parlor.sources.tables import Tables
from tests.builders import line, money, request, tables, ts, visit


def at(minute):
    return f"2025-01-21T10:{minute:02}:00"


def booking(target, minute, *services, rid=None):
    return request("create_booking", {"appointmentDate": "2025-02-01", "startAt": "2025-02-01T10:00:00Z",
                                      "endAt": "2025-02-01T11:00:00Z",
                                      "participants": [{"customerName": "A", "services": [{"serviceId": s} for s in services]}]},
                   target, at=at(minute), rid=rid)


def cash(target, minute, amount, **more):
    return request("checkout", {"payments": [{"method": "CASH", "amount": amount}], **more}, target, at=at(minute))


def test_kinds_interleave(spark):
    t = tables(
        spark, services=[{"id": "s", "name": "N", "price": money(40), "duration_min": 30, "supply_charge": money(0)}],
        staff=[{"id": "w", "commission_rate": money(10)}],
        appointments=[visit("v", status="SCHEDULED", total=40), visit("u", total=7, status="SCHEDULED", tax_total=money(1))],
        appointment_participants=[{"id": "p", "appointment_id": "v"}, {"id": "q", "appointment_id": "u"}],
        appointment_services=[line("l", "v", 40, assigned_staff_id="w"), line("m", "u", 7, status="COMPLETED")],
        api_requests=[
            booking("b1", 0, "s", "new"), booking("b2", 2, "s", "new"), booking("b2", 3, "s"), booking("v", 3, "s"),
            booking(None, 3, "s"),
            request("create_service", {"name": "New", "category": "C", "price": 5}, "new", at=at(1)),
            request("patch_service", {"price": 48}, "s", at=at(4)), booking("b3", 5, "s"),
            request("check_in", {}, "b3", at=at(4)), request("start_service", {}, "b3", at=at(6)),
            cash("v", 10, 40), request("complete_appointment", {}, "v", at=at(11)),
            request("complete_service_line", {}, "l", at=at(12)),
            request("add_service_line", {"serviceId": "s", "status": "COMPLETED", "assignedStaffId": "w"}, "p", at=at(13)),
            request("generate_commissions", {"appointmentId": "v"}, at=at(14)),
            cash("v", 15, 98, tip=10), request("add_service_line", {"serviceId": "s"}, "p", at=at(16)),
            request("generate_commissions", {"appointmentId": "v"}, at=at(17)),
            request("generate_commissions", {"appointmentId": "v"}, at=at(18)),
            request("cancel_service_line", {}, "m", at=at(19)), request("complete_service_line", {}, "m", at=at(20))])
    done = replay_requests(t)
    got = {r.appointment_id: r for r in done.result.collect()}
    assert set(got) == {"v", "u", "b2", "b3"}
    assert (got["b2"].service_total, got["b2"].line_count, got["b3"].service_total) == (money(45), 2, money(48))
    assert (got["b3"].status, got["b3"].checked_in_at, got["b3"].actual_start_at) == (
        "SERVING", None, ts(at(6)).replace(tzinfo=None))
    v = got["v"]
    assert (v.status, v.payment_status, v.service_total, v.tip_total, v.grand_total, v.line_count, v.commission_total) == (
        "COMPLETED", "PAID", money(88), money(10), money(98), 2, money("8.80"))
    # Canceling refreshes the totals, completing afterwards does not; tax stays.
    assert (got["u"].service_total, got["u"].grand_total, got["u"].tax_total) == (money(0), money(0), money(1))
    log = {r.request_id: (r.kind, r.requested_at.minute) for r in t.api_requests.collect()}
    rejected = sorted((log[r.request_id][1], log[r.request_id][0], r.reason) for r in done.rejects.collect())
    assert rejected == [
        (0, "create_booking", "UNKNOWN_SERVICE"), (3, "create_booking", "INVALID_ID"), (3, "create_booking", "INVALID_ID"),
        (3, "create_booking", "INVALID_ID"), (4, "check_in", "NOT_FOUND"), (10, "checkout", "INCOMPLETE"),
        (11, "complete_appointment", "NOT_READY"), (14, "generate_commissions", "NOT_PAID"),
        (16, "add_service_line", "APPOINTMENT_NOT_OPEN")]
    assert done.tables["payments"].count() == 1 and done.tables["appointment_services"].where("id = 'm'").first().status == "COMPLETED"


def test_redemptions_and_checkouts_share_a_balance(spark):
    def by_card(vid, minute, amount):
        return request("checkout", {"payments": [{"method": "GIFT_CARD", "amount": amount, "giftCardCode": "GC"}]}, vid, at=at(minute))

    card = {"id": "c", "code": "GC", "remaining_balance": money(100), "status": "ACTIVE", "purchased_at": ts("2024-01-01T00:00:00")}
    t = tables(spark, gift_cards=[card], appointments=[visit(f"v{k}", total=60 if k < 2 else 40, status="SERVING") for k in range(4)],
               appointment_services=[line(f"l{k}", f"v{k}", 60 if k < 2 else 40, status="COMPLETED") for k in range(4)],
               api_requests=[by_card("v0", 0, 60), by_card("v1", 1, 60), request("redeem_gift_card", {"amount": 5}, "c", at=at(2)),
                             by_card("v2", 3, 40), request("redeem_gift_card", {"amount": 35}, "c", at=at(4)), by_card("v3", 5, 40)])
    done = replay_requests(t)
    assert {r.appointment_id for r in done.result.collect() if r.payment_status == "PAID"} == {"v0"}
    assert sorted(r.reason for r in done.rejects.collect()) == ["CARD_NOT_ACTIVE", "INSUFFICIENT_BALANCE", "INSUFFICIENT_BALANCE"]
    ledger = done.tables["gift_card_transactions"].orderBy("created_at").collect()
    assert [(r.balance_before, r.balance_after) for r in ledger] == [(money(a), money(b)) for a, b in ((100, 40), (40, 35), (35, 0))]
    assert done.tables["gift_cards"].first().status == "USED"


LIFECYCLE = ["check_in", "start_service", "complete_appointment"]


@pytest.mark.parametrize("kinds", [["checkout"], LIFECYCLE, ["generate_commissions"], ["create_booking"], ["patch_service_line"]])
def test_single_kinds_equal_their_own_job(spark, small_dir, kinds):
    t = Tables(spark, small_dir)
    t = t.replace(api_requests=t.api_requests.where(t.api_requests.kind.isin(kinds)))
    job = {"checkout": K.settle_checkouts, "check_in": B.apply_lifecycle_events, "generate_commissions": C.accrue_commissions,
           "create_booking": B.ingest_bookings, "patch_service_line": B.patch_service_lines}[kinds[0]]
    columns = ["status", "payment_status", "service_total", "tax_total", "tip_total", "grand_total", "has_private_booking",
               "checked_in_at", "actual_start_at", "actual_end_at"]
    own, all_in_order = job(t), replay_requests(t)
    expected = own.tables.get("appointments", t.appointments).select("id", *columns)
    found = all_in_order.tables["appointments"].select("id", *columns)
    assert expected.exceptAll(found).count() == 0 and found.exceptAll(expected).count() == 0
    reasons = [{(r.request_id, r.reason) for r in done.rejects.collect()} for done in (own, all_in_order)]
    assert reasons[0] == reasons[1]
    for name in ("service_commissions", "payments"):
        if name in own.tables:
            assert own.tables[name].select("id").exceptAll(all_in_order.tables[name].select("id")).count() == 0
