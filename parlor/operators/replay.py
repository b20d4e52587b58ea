"""The whole request log applied in order, each request seeing what earlier ones changed.

Most of a request can be judged by joins: its own fields, and the catalog and
staff in force when it came. What depends on earlier requests (is the visit open,
paid, complete; what is left on a gift card) is decided by a fold over the
requests of each visit in their order. Visits only meet through gift cards that
may run short. Those are found by sums beforehand, and the visits that share one
are folded together; all others are folded alone.

The fold returns verdicts, commissions and the visits' final state. The new
tables follow from these by joins: a line column, for example, has the value of
the last accepted request that set it.
"""

from __future__ import annotations

import json
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlor.functions import rules as R
from parlor.functions.asof import totals_before
from parlor.functions.components import connected_components
from parlor.functions.folds import sorted_fold
from parlor.functions.patching import Applied, fold_fields, merged, named_rows, stable_id
from parlor.functions.steps import written
from parlor.operators import bookings as B
from parlor.operators import checkout as K
from parlor.operators import giftcards as G
from parlor.operators.history import catalog_at_request, current_services, staff_since
from parlor.sources import requests as Q
from parlor.sources.tables import Tables

#: One more than the largest amount, in cents, that a money column holds.
TOO_MUCH = 10**12
LINE_KINDS = ("patch_service_line", "cancel_service_line", "complete_service_line", "reassign_service_line")
LIFECYCLE = {"check_in": "CHECKED_IN", "start_service": "SERVING", "complete_appointment": "COMPLETED"}

DECISION = T.StructType([T.StructField("what", T.StringType()), T.StructField("id", T.StringType()),
                         T.StructField("request_id", T.LongType()), T.StructField("reason", T.StringType()),
                         T.StructField("value", T.StringType())])


# ---------------------------------------------------------------- the fold

def _rounded(top: int | Decimal, bottom: int = 1) -> int:
    return int((Decimal(top) / bottom).quantize(Decimal(1), ROUND_HALF_UP))


def _refresh(visit: dict) -> None:
    live = [x for x in visit["lines"].values() if x.get("status") not in (None, "CANCELED")]
    visit["service"] = sum(x["price"] for x in live)
    visit["grand"] = visit["service"] - visit["discount"]
    visit["private"] = any(x.get("private") for x in live)


def _unready(visit: dict) -> str | None:
    if not visit["lines"]:
        return "NO_LINES"
    if any(x.get("status") not in (None, "COMPLETED", "CANCELED") for x in visit["lines"].values()):
        return "INCOMPLETE"
    return None


def _draw(cards: dict, card: dict, amount: int, at: int) -> str | None:
    """Take `amount` from a card, or tell why not. Only cards that may run short have a state of their own."""
    now = cards.setdefault(card["id"], dict(card)) if card["short"] else dict(card)
    if now.get("status") != "ACTIVE":
        return "NOT_ACTIVE"
    if now.get("expires") is not None and now["expires"] < at:
        return "EXPIRED"
    if amount > now["balance"]:
        return "INSUFFICIENT_BALANCE"
    now["balance"] -= amount
    if now["balance"] == 0:
        now["status"] = "USED"
    return None


def _pay(visit: dict, cards: dict, x: dict, at: int) -> str | None:
    """Settle a checkout, all or nothing."""
    if visit["status"] == "CANCELED":
        return "CANCELED"
    if visit["payment"] == "PAID":
        return "ALREADY_PAID"
    if _unready(visit) or not x.get("tenders"):
        return _unready(visit) or "NO_PAYMENTS"
    tax, tip = _rounded(Decimal(x["rate"]) * visit["service"]) if "rate" in x else TOO_MUCH, x.get("tip", TOO_MUCH)
    grand = visit["service"] + tax + tip - visit["discount"]
    if max(abs(tax), abs(tip), abs(grand)) >= TOO_MUCH or grand != x.get("total"):
        return "TOTAL_MISMATCH"
    if x.get("bad_tender"):
        return x["bad_tender"]
    drawn = {t["card"]["id"] for t in x["tenders"] if "card" in t}
    before = {i: dict(cards[i]) for i in drawn if i in cards}
    for tender in sorted((t for t in x["tenders"] if "card" in t), key=lambda t: t["index"]):
        failure = _draw(cards, tender["card"], tender["amount"], at)
        if failure:
            for i in drawn:
                cards.pop(i, None)
            cards.update(before)
            return failure if failure == "INSUFFICIENT_BALANCE" else f"CARD_{failure}"
    visit.update(payment="PAID", status="COMPLETED", tax=tax, tip=tip, grand=grand)
    visit.setdefault("ended", at)
    return None


def _change_line(visit: dict, kind: str, x: dict) -> None:
    line = visit["lines"][x["line"]]
    if kind == "cancel_service_line":
        line["status"] = "CANCELED"
    elif kind == "complete_service_line":
        line["status"] = "COMPLETED"
    for name, given in x.get("sets", {}).items():
        line[name] = given.get("v")
    if kind in ("patch_service_line", "cancel_service_line"):
        _refresh(visit)


def _step(state: dict | None, row: dict) -> tuple[list[dict], dict]:
    """Apply one request, or take in a visit or line as it stood before all requests."""
    state = state or {"visits": {}, "cards": {}}
    kind, x, visits = row["kind"], json.loads(row["payload"]), state["visits"]
    if kind == "visit":
        visits[row["visit"]] = {"discount": 0, **x, "lines": {}}
        return [], state
    if kind == "line":
        visits[row["visit"]]["lines"][x.pop("line")] = x
        return [], state
    order, at, visit, out = (row["at_us"], row["request_id"]), row["at_us"], visits.get(row["visit"]), []
    if visit and "born" in visit and (visit["born"]["t"], visit["born"]["r"]) > order:
        visit = None
    unknown_line = kind in LINE_KINDS and (visit is None or x.get("line") not in visit["lines"])
    if x.get("first"):
        reason = x["first"]
    elif kind == "redeem_gift_card":
        reason = _draw(state["cards"], x["card"], x["amount"], at)
    elif visit is None or unknown_line:
        reason = "NOT_FOUND"
    elif kind == "add_service_line" and visit["status"] not in R.OPEN_VISIT_STATUSES:
        reason = "APPOINTMENT_NOT_OPEN"
    elif kind == "complete_appointment" and _unready(visit):
        reason = "NOT_READY"
    elif kind == "generate_commissions" and visit["payment"] != "PAID":
        reason = "NOT_PAID"
    elif kind == "checkout":
        reason = _pay(visit, state["cards"], x, at)
    else:
        reason = x.get("then")
    if reason is None and visit is not None:
        visit["touched"] = at
        if kind in LINE_KINDS:
            _change_line(visit, kind, x)
        elif kind == "add_service_line":
            visit["lines"][x["line"]["line"]] = x["line"]
            _refresh(visit)
        elif kind in LIFECYCLE:
            visit["status"] = LIFECYCLE[kind]
            if kind == "check_in":
                visit["checked_in"] = at
            else:
                visit.setdefault("started" if kind == "start_service" else "ended", at)
        elif kind == "generate_commissions":
            out = _accrue(visit, row)
    return out + [{"what": "request", "id": row["visit"], "request_id": row["request_id"], "reason": reason}], state


def _accrue(visit: dict, row: dict) -> list[dict]:
    out = []
    for key, line in visit["lines"].items():
        staff = line.get("staff") or {}
        known = "id" in staff and ("since" not in staff or (staff["since"]["t"], staff["since"]["r"]) < (row["at_us"], row["request_id"]))
        if line.get("status") == "COMPLETED" and known and staff.get("known") and not line.get("earned"):
            line["earned"] = True
            rate = staff.get("rate", 0)
            value = {"staff_id": staff["id"], "staff_name_snapshot": line.get("name"), "price": line["price"], "rate": rate,
                     "amount": _rounded(line["price"] * rate, 10_000)}
            out.append({"what": "commission", "id": key, "request_id": row["request_id"], "value": json.dumps(value)})
    return out


def _finish(state: dict) -> list[dict]:
    return [{"what": "visit", "id": key, "value": json.dumps({k: v for k, v in visit.items() if k not in ("lines", "born")})}
            for key, visit in state["visits"].items() if "touched" in visit]


# ---------------------------------------------------------------- rows of the fold

def _cents(c: str | Column) -> Column:
    return (R.col(c) * 100).cast("long")


def _moment(order: Column) -> Column:
    """An order key with its time in microseconds; null stays null."""
    return F.when(order.isNotNull(), F.struct(F.unix_micros(order["t"]).alias("t"), order["r"].alias("r")))


def _with_staff(rows: DataFrame, staff_id: Column, staff: DataFrame) -> DataFrame:
    """Adds `staff`: the technician with their rate and since when they are known; null for a null id."""
    rows = rows.join(staff.select(F.col("st_id").alias("w_id"), F.col("st_rate").alias("w_rate"),
                                  F.col("st_since").alias("w_since")), staff_id == F.col("w_id"), "left")
    return rows.withColumn("staff", F.when(staff_id.isNotNull(), F.struct(
        staff_id.alias("id"), F.col("w_id").isNotNull().alias("known"), _cents("w_rate").alias("rate"),
        _moment(F.col("w_since")).alias("since")))).drop("w_id", "w_rate", "w_since")


def _line_state(name: Column) -> Column:
    return F.struct(name.alias("line"), _cents("price_snapshot").alias("price"), F.col("is_private_booking").alias("private"),
                    "status", "staff", F.col("assigned_staff_name").alias("name"))


def _event(rows: DataFrame, visit: Column, payload: Column) -> DataFrame:
    return rows.select(visit.alias("visit"), "kind", "requested_at", "request_id", F.to_json(payload).alias("payload"))


def _line_events(t: Tables, staff: DataFrame) -> DataFrame:
    """Edits, cancellations, completions and reassignments of lines."""
    cmds = Q.body_fields(Q.commands(t.api_requests, LINE_KINDS), B.LINE_COMMAND_BODY)
    homes = named_rows(t.appointment_services, "id", cmds, "target_id").select(
        F.col("id").alias("k_id"), F.col("appointment_id").alias("visit"))
    cmds = cmds.join(homes, F.col("target_id") == F.col("k_id"), "left")
    edits, moves = F.col("kind") == "patch_service_line", F.col("kind") == "reassign_service_line"
    cmds = _with_staff(cmds, F.when(edits, R.blank_to_null(Q.field("assignedStaffId"))).otherwise(
        R.js_trim(Q.field("assignedStaffId"))), staff)
    fields = B.line_patch_fields()

    def given(value: Column, is_set: Column) -> Column:
        return F.when(is_set, F.struct(value.alias("v")))

    known = F.coalesce(F.col("staff.known") & (F.col("staff.since").isNull() | (
        F.col("staff.since") < _moment(Q.order_key()))), F.lit(False))
    sets = F.struct(
        given(_cents(fields["price_snapshot"][0]), edits & fields["price_snapshot"][1]).alias("price"),
        given(fields["is_private_booking"][0], edits & fields["is_private_booking"][1]).alias("private"),
        given(fields["status"][0], edits & fields["status"][1]).alias("status"),
        given(F.col("staff"), (edits & Q.has("assignedStaffId")) | moves).alias("staff"),
        given(F.when(moves, R.js_trim(Q.field("assignedStaffName"))).otherwise(fields["assigned_staff_name"][0]),
              (edits & Q.has("assignedStaffName")) | moves).alias("name"))
    first = F.when(moves & R.is_blank(Q.field("assignedStaffId")), "MISSING_STAFF_ID").when(
        moves & R.is_blank(Q.field("assignedStaffName")), "MISSING_STAFF_NAME")
    then = F.when(edits, B.line_patch_failure()).when(moves & ~known, "UNKNOWN_STAFF")
    return _event(cmds, F.col("visit"), F.struct(F.col("target_id").alias("line"), first.alias("first"), then.alias("then"),
                                                 F.when(edits | moves, sets).alias("sets")))


def _card() -> Column:
    return F.struct(F.col("c_id").alias("id"), _cents("c_balance").alias("balance"), F.col("c_status").alias("status"),
                    F.unix_micros("c_expires").alias("expires"), F.coalesce("short", F.lit(False)).alias("short"))


def short_cards(draws: DataFrame) -> DataFrame:
    """(s_id, short): cards whose verdicts depend on the order of `draws` (c_id, c_balance, amount).

    Draws above the balance never succeed. If the others together stay below
    it, each of them succeeds in any order.
    """
    possible = F.sum(F.when(F.col("amount") <= F.col("c_balance"), F.col("amount")))
    return draws.groupBy(F.col("c_id").alias("s_id")).agg(
        ((possible >= F.first("c_balance")) & (F.count("*") > 1)).alias("short")).where("short")


def _payments(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Checkout requests, their tenders with cards, and redemptions with cards."""
    checkouts = K.checkout_requests(t)
    tenders = K.tender_rows(checkouts, t.gift_cards).select(
        "*", F.col("card.card_id").alias("c_id"), F.col("card.balance").alias("c_balance"),
        F.col("card.status").alias("c_status"), F.col("card.expires").alias("c_expires"))
    redeems = G.redemption_requests(t)
    known = F.col("c_from").isNull() | (F.col("c_from") <= F.col("requested_at"))
    redeems = redeems.join(G.card_states(t), (F.col("gift_card_id") == F.col("c_id")) & known, "left")
    return checkouts, written(tenders, "tenders"), written(redeems, "redemptions")


def _payment_events(checkouts: DataFrame, tenders: DataFrame, redeems: DataFrame, short: DataFrame) -> DataFrame:
    tenders = tenders.join(short, F.col("c_id") == F.col("s_id"), "left")
    per = tenders.groupBy(F.col("request_id").alias("t_id")).agg(
        F.min(K.tender_failure()).alias("bad"), F.collect_list(F.struct(
            F.col("tender_index").alias("index"), _cents("amount").alias("amount"),
            F.when(F.col("c_id").isNotNull(), _card()).alias("card"))).alias("paid_by"))
    rate = F.coalesce(Q.field("taxRate"), F.lit(0)).try_cast("decimal(20,10)")
    checkouts = checkouts.join(per, F.col("request_id") == F.col("t_id"), "left")
    paid = _event(checkouts, F.col("target_id"), F.struct(
        rate.cast("string").alias("rate"), _cents(R.to_money(F.coalesce(Q.field("tip"), F.lit(0)))).alias("tip"),
        _cents("tender_total").alias("total"), F.col("bad.reason").alias("bad_tender"), F.col("paid_by").alias("tenders")))
    redeems = redeems.join(short, F.col("c_id") == F.col("s_id"), "left")
    first = F.when(F.col("amount").isNull() | (F.col("amount") <= 0), "INVALID_AMOUNT").when(F.col("c_id").isNull(), "NOT_FOUND")
    alone = F.concat(F.lit("redeem:"), "request_id")
    redeemed = redeems.withColumn("kind", F.lit("redeem_gift_card")).withColumn(
        "place", F.when(F.coalesce("short", F.lit(False)), F.concat(F.lit("card:"), "c_id")).otherwise(alone))
    return paid.unionByName(_event(redeemed, F.col("place"), F.struct(
        first.alias("first"), _cents("amount").alias("amount"), _card().alias("card"))))


def _visit_rows(t: Tables, events: DataFrame, born: DataFrame, staff: DataFrame) -> DataFrame:
    """The visits that events name, and their lines, as they stood before all requests or when booked."""
    visits = named_rows(t.appointments, "id", events, "visit").join(born, F.col("id") == F.col("b_id"), "left")
    state = F.struct(
        "status", F.col("payment_status").alias("payment"), _cents("discount").alias("discount"),
        _cents("service_total").alias("service"), _cents("tax_total").alias("tax"), _cents("tip_total").alias("tip"),
        _cents("grand_total").alias("grand"), F.col("has_private_booking").alias("private"),
        F.unix_micros("checked_in_at").alias("checked_in"), F.unix_micros("actual_start_at").alias("started"),
        F.unix_micros("actual_end_at").alias("ended"), _moment(F.col("born")).alias("born"))
    lines = named_rows(t.appointment_services, "appointment_id", visits, "id")
    earned = named_rows(t.service_commissions, "appointment_id", visits, "id").select(
        F.col("appointment_service_id").alias("e_id")).distinct()
    lines = _with_staff(lines, F.col("assigned_staff_id"), staff).join(earned, F.col("id") == F.col("e_id"), "left")
    known = _line_state(F.col("id")).withField("earned", F.col("e_id").isNotNull())
    none = (F.lit(None).cast("timestamp").alias("requested_at"), F.lit(None).cast("long").alias("request_id"))
    return visits.select(F.col("id").alias("visit"), F.lit("visit").alias("kind"), *none, F.to_json(state).alias("payload"),
                         F.lit(0).alias("phase")).unionByName(
        lines.select(F.col("appointment_id").alias("visit"), F.lit("line").alias("kind"), *none,
                     F.to_json(known).alias("payload"), F.lit(1).alias("phase")))


# ---------------------------------------------------------------- the job

def _booked(t: Tables, catalog: B.Catalog) -> tuple[Applied, DataFrame]:
    """Accepted bookings added to the tables, and (b_id, born) with the request that made each visit."""
    verdicts = B.booking_verdicts(t, catalog).join(
        t.appointments.select(F.col("id").alias("x_id")), F.col("target_id") == F.col("x_id"), "left")
    free = F.col("target_id").isNotNull() & F.col("x_id").isNull()
    first = verdicts.where(F.col("reason").isNull() & free).groupBy(F.col("target_id").alias("b_id")).agg(
        F.min(Q.order_key()).alias("born"))
    verdicts = verdicts.join(first, F.col("target_id") == F.col("b_id"), "left")
    reason = F.when(F.col("reason").isNull() & ~F.coalesce(free & (F.col("born") == Q.order_key()), F.lit(False)),
                    "INVALID_ID").otherwise(F.col("reason"))
    verdicts = written(verdicts.withColumn("reason", reason).drop("x_id", "b_id", "born"), "bookings")
    return B.ingest_bookings(t, verdicts, catalog), written(first, "born")


def _labels(events: DataFrame, tenders: DataFrame, short: DataFrame) -> DataFrame:
    """(l_node, label) of visits and cards that meet through cards that may run short."""
    visits = events.where("kind = 'checkout'").select("request_id", "visit")
    shared = tenders.join(short, F.col("c_id") == F.col("s_id")).join(visits, "request_id")
    links = shared.select(F.col("visit"), F.concat(F.lit("card:"), "c_id"))
    return connected_components(links).select(F.col("node").alias("l_node"), F.col("component").alias("label"))


def replay_requests(t: Tables) -> Applied:
    """Every visit after the whole log, and new versions of the tables that requests change.

    Master data other than services, supplies, payroll and the issuing of cards
    do not touch visits and have jobs of their own.
    """
    t = t.replace(api_requests=written(t.api_requests.dropDuplicates(["request_id"]), "requests"))
    staff = written(staff_since(t), "staff")
    catalog = catalog_at_request(t, staff)
    bookings, born = _booked(t, catalog)
    stored = t.replace(**{name: written(frame, name) for name, frame in bookings.tables.items()})

    added = written(B.line_values(B.added_line_verdicts(stored, catalog, check_visit=False)), "added")
    new_lines = B.added_lines(added)
    # Requests may also name the lines that earlier ones add.
    every_line = stored.replace(appointment_services=stored.appointment_services.unionByName(new_lines))
    checkouts, tenders, redeems = _payments(stored)
    draws = tenders.where("c_id is not null").select("c_id", "c_balance", "amount").unionByName(
        redeems.where("c_id is not null").select("c_id", "c_balance", "amount"))
    short = written(short_cards(draws), "short")
    # A line's own checks come before and after the one on its visit.
    early = F.when(F.col("reason").isin("MISSING_SERVICE_ID", "PARTICIPANT_NOT_FOUND"), F.col("reason"))
    plain = Q.body_fields(Q.commands(t.api_requests, [*LIFECYCLE, "generate_commissions"]), {"appointmentId": Q.TEXT})
    events = written(
        _event(plain, F.when(F.col("kind") == "generate_commissions", Q.field("appointmentId")).otherwise(F.col("target_id")),
               F.struct(F.lit(0).alias("none")))
        .unionByName(_event(_with_staff(added, F.col("assigned_staff_id"), staff), F.col("p_appointment_id"), F.struct(
            early.alias("first"), F.col("reason").alias("then"), _line_state(B.added_line_id()).alias("line"))))
        .unionByName(_line_events(every_line, staff))
        .unionByName(_payment_events(checkouts, tenders, redeems, short)), "events")
    rows = _visit_rows(stored, events, born, staff).unionByName(events.withColumn("phase", F.lit(2)))
    alone = F.coalesce(F.col("visit"), F.concat(F.lit("request:"), "request_id"))
    rows = rows.join(_labels(events, tenders, short), F.col("visit") == F.col("l_node"), "left").withColumn(
        "label", F.coalesce("label", alone)).withColumn("at_us", F.coalesce(F.unix_micros("requested_at"), F.lit(0))).withColumn(
        "request_id", F.coalesce("request_id", F.lit(0)))
    decided = written(sorted_fold(rows.select("label", "phase", "at_us", "request_id", "visit", "kind", "payload"), "label",
                                  ["phase", "at_us", "request_id"], DECISION, _step, finish=_finish), "decided")
    return _outcome(stored, bookings, decided, new_lines, tenders, redeems)


VISIT_STATE = ("status string, payment string, service long, tax long, tip long, grand long, private boolean, "
               "checked_in long, started long, ended long, touched long")
COMMISSION = "staff_id string, staff_name_snapshot string, price long, rate long, amount long"


def _money(cents: str) -> Column:
    return (F.col(cents).cast("decimal(20,0)") / 100).cast("decimal(12,2)")


def _outcome(t: Tables, bookings: Applied, decided: DataFrame, new_lines: DataFrame, tenders: DataFrame,
             redeems: DataFrame) -> Applied:
    accepted = decided.where("what = 'request' and reason is null").select("request_id", F.col("id").alias("place"))
    rejects = decided.where("what = 'request' and reason is not null").select("request_id", "reason").unionByName(bookings.rejects)
    requests = t.api_requests.join(accepted.select("request_id"), "request_id", "left_semi")

    final = decided.where("what = 'visit'").select(F.col("id").alias("f_id"), F.from_json("value", VISIT_STATE).alias("f")).select(
        "f_id", "f.*")
    final = final.select("f_id", *[F.col(c).alias(f"f_{c}") for c in ("status", "payment", "private")],
                         *[_money(c).alias(f"f_{c}") for c in ("service", "tax", "tip", "grand")],
                         *[F.timestamp_micros(c).alias(f"f_{c}") for c in ("checked_in", "started", "ended", "touched")])
    swap = {"status": "status", "payment_status": "payment", "service_total": "service", "tax_total": "tax", "tip_total": "tip",
            "grand_total": "grand", "has_private_booking": "private", "checked_in_at": "checked_in",
            "actual_start_at": "started", "actual_end_at": "ended", "updated_at": "touched"}
    visits = t.appointments
    visits = visits.join(final, visits["id"] == F.col("f_id"), "left").select(*[
        F.when(F.col("f_id").isNotNull(), F.col(f"f_{swap[c]}")).otherwise(visits[c]).alias(c) if c in swap else visits[c]
        for c in visits.columns])

    # Read by the counts, the commissions and the new table.
    lines = written(_changed_lines(t.appointment_services.unionByName(new_lines.join(
        accepted.select(F.col("request_id").alias("a_id")), F.col("id") == stable_id(F.col("a_id"), kind="added-line"), "left_semi")),
        requests), "lines")
    earned = decided.where("what = 'commission'").select(
        F.col("id").alias("line"), "request_id", F.from_json("value", COMMISSION).alias("c")).join(
        requests.select("request_id", "requested_at"), "request_id")
    earned = earned.join(lines, F.col("line") == lines["id"]).select(
        stable_id(F.col("line"), kind="commission").alias("id"), "appointment_id", F.col("line").alias("appointment_service_id"),
        "appointment_participant_id", "c.staff_id", "c.staff_name_snapshot", "service_id", "service_name_snapshot",
        _money("c.price").alias("line_price"), _money("c.rate").cast("decimal(6,2)").alias("commission_rate"),
        _money("c.amount").alias("commission_amount"), F.lit(None).cast("string").alias("note"),
        F.lit(None).cast("string").alias("payroll_period_id"), F.col("requested_at").alias("created_at"))
    commissions = t.service_commissions.unionByName(earned)

    count = lines.groupBy(F.col("appointment_id").alias("n_id")).agg(F.count("*").alias("lines"))
    total = commissions.groupBy(F.col("appointment_id").alias("c_id")).agg(F.sum("commission_amount").alias("commission"))
    result = visits.join(count, F.col("id") == F.col("n_id"), "left").join(total, F.col("id") == F.col("c_id"), "left").select(
        F.col("id").alias("appointment_id"), "appointment_date", "status", "payment_status", "service_total", "tax_total",
        "tip_total", "grand_total", "has_private_booking", "checked_in_at", "actual_start_at", "actual_end_at",
        F.coalesce("lines", F.lit(0)).alias("line_count"),
        F.coalesce("commission", F.lit(0)).cast("decimal(18,2)").alias("commission_total"))
    services = current_services(t)
    return Applied(result, rejects.unionByName(services.rejects), {
        "appointments": visits, "appointment_participants": t.appointment_participants, "appointment_services": lines,
        "service_commissions": commissions, **services.tables, **_money_tables(t, accepted, tenders, redeems)})


def _changed_lines(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """`lines` with every column as the last accepted request that sets it leaves it."""
    cmds = Q.body_fields(requests.where(F.col("kind").isin(*LINE_KINDS)), B.LINE_COMMAND_BODY)
    edits, cancels, completes, moves = [F.col("kind") == kind for kind in LINE_KINDS]
    fields = {name: (value, edits & is_set) for name, (value, is_set) in B.line_patch_fields().items()}
    status, has_status = fields["status"]
    fields["status"] = (F.when(cancels, "CANCELED").when(completes, "COMPLETED").otherwise(status), cancels | completes | has_status)
    for name, key in (("assigned_staff_id", "assignedStaffId"), ("assigned_staff_name", "assignedStaffName")):
        value, is_set = fields[name]
        fields[name] = (F.when(moves, R.js_trim(Q.field(key))).otherwise(value), moves | is_set)
    fields |= {"completed_at": (F.col("requested_at"), completes), "overridden_at": (F.col("requested_at"), moves),
               "override_reason": (R.blank_to_null(Q.field("overrideReason")), moves),
               "override_by_staff_id": (R.blank_to_null(Q.field("overrideByStaffId")), moves)}
    folded = fold_fields(cmds, "target_id", Q.order_key(), fields)
    joined = lines.join(folded, lines["id"] == F.col("target_id"), "left")
    return joined.select(*[merged(c, lines[c]).alias(c) if c in fields else
                           F.coalesce("last_at", lines[c]).alias(c) if c == "updated_at" else lines[c] for c in lines.columns])


def _money_tables(t: Tables, accepted: DataFrame, tenders: DataFrame, redeems: DataFrame) -> dict[str, DataFrame]:
    """Payments, ledger and cards with what accepted checkouts and redemptions add."""
    requests = t.api_requests.select("request_id", "requested_at", "actor_staff_id", "target_id")
    paid = tenders.join(accepted.select("request_id"), "request_id", "left_semi").join(requests, "request_id")
    none, zero = F.lit(None).cast("string"), F.lit(0).cast("decimal(12,2)")
    at = F.col("requested_at")
    payments = paid.select(
        stable_id(F.col("request_id"), F.col("tender_index"), kind="payment").alias("id"), F.col("target_id").alias("appointment_id"),
        none.alias("customer_id"), "amount", zero.alias("tip_amount"), zero.alias("tax_amount"), "method",
        F.lit("PAID").alias("status"), none.alias("reference_no"), none.alias("notes"), none.alias("note"), at.alias("paid_at"),
        none.alias("created_by_staff_id"), F.col("c_id").alias("gift_card_id"), at.alias("created_at"), at.alias("updated_at"))
    draws = paid.where("c_id is not null").select(
        "request_id", "requested_at", "tender_index", "c_id", "c_balance", "amount", "actor_staff_id",
        F.col("target_id").alias("appointment_id"), none.alias("note")).unionByName(
        redeems.join(accepted.select("request_id"), "request_id", "left_semi").select(
            "request_id", "requested_at", F.lit(0).alias("tender_index"), "c_id", "c_balance", "amount", "actor_staff_id",
            "appointment_id", "note"))
    draws = totals_before(draws, "c_id", ["amount"], ("requested_at", "request_id", "tender_index"))
    before = (F.col("c_balance") - F.col("amount_before")).cast("decimal(12,2)")
    ledger = draws.select(
        stable_id(F.col("request_id"), F.col("tender_index"), kind="draw").alias("id"), F.col("c_id").alias("gift_card_id"),
        "appointment_id", F.lit("REDEEM").alias("transaction_type"), "amount", before.alias("balance_before"),
        (before - F.col("amount")).cast("decimal(12,2)").alias("balance_after"), "note",
        F.col("actor_staff_id").alias("created_by_staff_id"), at.alias("created_at"))
    return {"payments": t.payments.unionByName(payments), "gift_cards": G.cards_after(t.gift_cards, ledger),
            "gift_card_transactions": t.gift_card_transactions.unionByName(ledger)}
