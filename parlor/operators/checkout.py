"""Checkout: pricing, validation and all-or-nothing settlement of checkout requests.

Pricing and validation are per request and purely relational. Settlement is
ordered: a checkout is rejected when an earlier accepted one already paid its
visit, or when a gift-card tender exceeds what earlier accepted checkouts left
on the card; a rejected checkout changes nothing, even for its earlier
tenders. Checkouts only interact through shared visits and cards, so they are
grouped into connected components and each
component is folded in request order on sorted partitions.
"""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlor.functions import rules as R
from parlor.functions.components import connected_components
from parlor.functions.folds import sorted_fold
from parlor.functions.patching import Applied, named_rows, stable_id
from parlor.functions.steps import written
from parlor.operators.bookings import completion_readiness
from parlor.operators.giftcards import cards_after
from parlor.session import require_checkpoint_dir
from parlor.sources import requests as Q
from parlor.sources.tables import Tables

TENDER = T.StructType([T.StructField("method", Q.TEXT), T.StructField("amount", Q.NUM),
                       T.StructField("giftCardCode", Q.TEXT)])
MONEY = "decimal(12,2)"


def checkout_requests(t: Tables) -> DataFrame:
    cmds = Q.body_fields(Q.commands(t.api_requests, "checkout"),
                         {"payments": T.ArrayType(T.StringType()), "tip": Q.NUM,
                          "taxRate": Q.NUM, "note": Q.TEXT})
    tenders = F.transform(Q.field("payments"), lambda r: F.from_json(r, TENDER))
    total = F.aggregate(tenders, F.lit(0).cast("decimal(30,10)"),
                        lambda acc, x: (acc + F.coalesce(x["amount"], F.lit(0))).try_cast("decimal(30,10)"))
    return cmds.withColumn("tenders", tenders).withColumn(
        "tender_total", F.when(F.col("tenders").isNull(), F.lit(0).cast(MONEY)).otherwise(
            F.round(total, 2).try_cast(MONEY)))


def _priced(t: Tables) -> DataFrame:
    cmds = checkout_requests(t)
    v = named_rows(t.appointments, "id", cmds, "target_id").select(
        F.col("id").alias("v_id"), F.col("status").alias("v_status"),
        F.col("payment_status").alias("v_payment_status"), F.col("service_total").alias("v_service_total"),
        F.col("discount").alias("v_discount"), F.col("actual_end_at").alias("v_actual_end_at"))
    j = cmds.join(v, F.col("target_id") == F.col("v_id"), "left")
    rate = F.coalesce(Q.field("taxRate"), F.lit(0)).try_cast("decimal(20,10)")
    tax = F.round(F.col("v_service_total") * rate, 2).try_cast(MONEY)
    tip = F.round(F.coalesce(Q.field("tip"), F.lit(0)), 2).try_cast(MONEY)
    discount = F.coalesce(F.col("v_discount"), F.lit(0)).cast(MONEY)
    grand = (F.col("v_service_total") + tax + tip - discount).try_cast(MONEY)
    return j.select("*", tax.alias("tax"), tip.alias("tip"), discount.alias("discount_"),
                    grand.alias("grand_total"))


def price_checkouts(t: Tables) -> DataFrame:
    """Tax (before discount), tip and grand total per checkout of a known visit.

    An amount too large for money is null, and so are the totals it enters.
    """
    p = _priced(t).filter(F.col("v_id").isNotNull())
    return p.select("request_id", F.col("target_id").alias("appointment_id"),
                    F.col("v_service_total").alias("service_total"),
                    F.col("discount_").alias("discount"), "tax", "tip", "grand_total",
                    "tender_total")


def tender_rows(cmds: DataFrame, cards: DataFrame) -> DataFrame:
    """One row per tender with its trimmed method and the card its code names."""
    tr = cmds.select("request_id", F.posexplode("tenders").alias("pos", "x"))
    tr = tr.select("request_id", (F.col("pos") + 1).alias("tender_index"),
                   F.upper(R.js_trim(F.col("x.method"))).alias("method"),
                   F.col("x.method").alias("raw_method"),
                   F.round(F.col("x.amount"), 2).try_cast(MONEY).alias("amount"),
                   F.col("x.amount").alias("raw_amount"),
                   R.js_trim(F.col("x.giftCardCode")).alias("card_code"))
    c = (cards.groupBy(F.col("code").alias("k_code"))
         .agg(F.min_by(F.struct(F.col("id").alias("card_id"), F.col("remaining_balance").alias("balance"),
                                F.col("status").alias("status"), F.col("expires_at").alias("expires")),
                       "id").alias("card")))
    gift = F.col("method") == "GIFT_CARD"
    return tr.join(c, gift & (F.col("card_code") == F.col("k_code")), "left")


def tender_failure() -> Column:
    """(i, reason): the first rule that a row of `tender_rows` breaks, with its position; null for none."""
    gift = F.col("method") == "GIFT_CARD"
    reason = Q.first_failure(
        (R.is_blank(F.col("raw_method")), "MISSING_METHOD"),
        (F.col("raw_amount").isNull() | (F.col("raw_amount") <= 0), "INVALID_AMOUNT"),
        (gift & R.is_blank(F.col("card_code")), "MISSING_CODE"),
        (gift & F.col("k_code").isNull(), "CARD_NOT_FOUND"))
    return F.when(reason.isNotNull(), F.struct(F.col("tender_index").alias("i"), reason.alias("reason")))


def checkout_verdicts(t: Tables) -> DataFrame:
    """Every checkout request with its pricing and the first check it fails."""
    p = _priced(t)
    ready = completion_readiness(t, p).select(F.col("appointment_id").alias("r_id"), "total_lines",
                                           "incomplete_lines")
    p = p.join(ready, F.col("target_id") == F.col("r_id"), "left")
    first_tender = tender_rows(p, t.gift_cards).groupBy(F.col("request_id").alias("tf_id")).agg(
        F.min(tender_failure()).alias("tf"))
    p = p.join(first_tender, F.col("request_id") == F.col("tf_id"), "left")
    reason = Q.first_failure(
        (F.col("v_id").isNull(), "NOT_FOUND"),
        (F.col("v_status") == "CANCELED", "CANCELED"),
        (F.col("v_payment_status") == "PAID", "ALREADY_PAID"),
        (F.coalesce(F.col("total_lines"), F.lit(0)) == 0, "NO_LINES"),
        (F.col("incomplete_lines") > 0, "INCOMPLETE"),
        (F.coalesce(F.size("tenders"), F.lit(0)) <= 0, "NO_PAYMENTS"),
        (~F.coalesce(F.col("tender_total") == F.col("grand_total"), F.lit(False)), "TOTAL_MISMATCH"),
        (F.col("tf").isNotNull(), "TENDER"))
    reason = F.when(reason == "TENDER", F.col("tf.reason")).otherwise(reason)
    return p.withColumn("reason", reason)


def validate_checkouts(t: Tables) -> DataFrame:
    """Checkout requests failing a check that does not depend on other checkouts."""
    v = checkout_verdicts(t)
    return v.filter(F.col("reason").isNotNull()).select(
        "request_id", F.col("target_id").alias("appointment_id"), "reason")


# ---------------------------------------------------------------- components

def checkout_groups(uses: DataFrame) -> DataFrame:
    """(request_id, label) of checkouts that share a visit or card with another, directly or through others.

    `uses` has a row (request_id, k) for every visit and card that a checkout touches.
    """
    first = uses.groupBy("k").agg(F.min("request_id").alias("first"), F.max("request_id").alias("last"))
    links = uses.join(first.filter("first < last"), "k").select("request_id", "first")
    return connected_components(links).select(F.col("node").alias("g_id"), F.col("component").alias("label"))


# ---------------------------------------------------------------- settlement

SETTLE_OUT = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("accepted", T.BooleanType()),
    T.StructField("reason", T.StringType()), T.StructField("tender_index", T.IntegerType()),
    T.StructField("card_id", T.StringType()), T.StructField("balance_before", T.DecimalType(12, 2)),
    T.StructField("balance_after", T.DecimalType(12, 2)),
])


def _settle_step(state: dict | None, row: dict) -> tuple[list[dict], dict]:
    """Decide one checkout against the visits and card balances of its component."""
    if state is None:
        state = {"paid": set(), "cards": {}}
    rid, now = row["request_id"], row["at_us"]
    tenders = json.loads(row["tenders_json"])
    if row["appointment_id"] in state["paid"]:
        return [_settle_row(rid, False, "ALREADY_PAID")], state
    cards = {}
    moves = []
    for td in sorted(tenders, key=lambda x: x["tender_index"]):
        if td.get("card_id") is None:
            moves.append((td["tender_index"], None, None, None))
            continue
        cid = td["card_id"]
        cur = cards.get(cid) or state["cards"].get(cid) or {
            "balance": Decimal(td["c_balance"]), "status": td["c_status"],
            "expires": td.get("c_expires_us")}
        cur = dict(cur)
        amount = Decimal(td["amount"])
        if cur["status"] != "ACTIVE":
            return [_settle_row(rid, False, "CARD_NOT_ACTIVE")], state
        if cur["expires"] is not None and cur["expires"] < now:
            return [_settle_row(rid, False, "CARD_EXPIRED")], state
        if amount > cur["balance"]:
            return [_settle_row(rid, False, "INSUFFICIENT_BALANCE")], state
        before = cur["balance"]
        cur["balance"] = before - amount
        if cur["balance"] == 0:
            cur["status"] = "USED"
        cards[cid] = cur
        moves.append((td["tender_index"], cid, before, cur["balance"]))
    state["cards"].update(cards)
    state["paid"].add(row["appointment_id"])
    return [_settle_row(rid, True, None, i, c, b, a) for i, c, b, a in moves], state


def _settle_row(rid, accepted, reason, index=None, card=None, before=None, after=None) -> dict:
    return {"request_id": rid, "accepted": accepted, "reason": reason, "tender_index": index,
            "card_id": card, "balance_before": before, "balance_after": after}


def settlement(t: Tables) -> dict[str, DataFrame]:
    """Decisions of valid checkouts and their tenders, in request order per component.

    The checkout requests with their verdicts are checkpointed once: every
    later step (components, fold, payments) reads them several times.
    """
    require_checkpoint_dir(t.spark)
    v = checkout_verdicts(t).drop("b_keys").checkpoint()
    valid = v.filter(F.col("reason").isNull())
    tenders = tender_rows(valid, t.gift_cards).checkpoint()
    edges = (valid.select("request_id", F.concat(F.lit("v:"), F.col("target_id")).alias("k"))
             .unionByName(tenders.filter(F.col("card.card_id").isNotNull())
                          .select("request_id", F.concat(F.lit("c:"), F.col("card.card_id")).alias("k"))))
    groups = checkout_groups(edges)
    tender_json = tenders.groupBy(F.col("request_id").alias("t_id")).agg(F.to_json(F.collect_list(F.struct(
        F.col("tender_index"), F.col("amount").cast("string").alias("amount"),
        F.col("card.card_id").alias("card_id"), F.col("card.balance").cast("string").alias("c_balance"),
        F.col("card.status").alias("c_status"),
        F.unix_micros(F.col("card.expires")).alias("c_expires_us")))).alias("tenders_json"))
    rows = (valid.join(groups, F.col("request_id") == F.col("g_id"), "left")
            .withColumn("label", F.coalesce("label", "request_id"))
            .join(tender_json, F.col("request_id") == F.col("t_id"))
            .select("label", "requested_at", "request_id", F.col("target_id").alias("appointment_id"),
                    F.unix_micros("requested_at").alias("at_us"), "tenders_json"))
    # Every output reads the decisions, so they are written once.
    decided = written(sorted_fold(rows, "label", ["requested_at", "request_id"], SETTLE_OUT, _settle_step), "decided")
    return {"verdicts": v, "tenders": tenders, "decided": decided}


def settle_checkouts(t: Tables) -> Applied:
    """Payments of accepted checkouts; visits paid and completed; card redemptions."""
    s = settlement(t)
    v, tenders, decided = s["verdicts"], s["tenders"], s["decided"]
    accepted = decided.filter("accepted")
    meta = v.select("request_id", "requested_at", "actor_staff_id", "target_id", "grand_total",
                    "tax", "tip", "v_actual_end_at")
    pays = (accepted.join(tenders.select("request_id", "tender_index", "method", "amount"),
                          ["request_id", "tender_index"])
            .join(meta, "request_id"))
    result = pays.select("request_id", F.col("tender_index").cast("int").alias("tender_index"),
                         F.col("target_id").alias("appointment_id"), "method", "amount",
                         F.col("card_id").alias("gift_card_id"), F.lit("PAID").alias("status"),
                         F.lit(0).cast(MONEY).alias("tip_amount"), F.lit(0).cast(MONEY).alias("tax_amount"),
                         F.col("requested_at").alias("paid_at"))
    rejected = (decided.filter(~F.col("accepted")).select("request_id", "reason")
                .unionByName(Q.rejects(v)))
    ledger = pays.filter(F.col("card_id").isNotNull()).select(
        stable_id(F.col("request_id"), F.col("tender_index"), kind="checkout-redeem").alias("id"),
        F.col("card_id").alias("gift_card_id"), F.col("target_id").alias("appointment_id"),
        F.lit("REDEEM").alias("transaction_type"), "amount", "balance_before", "balance_after",
        F.lit(None).cast("string").alias("note"), F.col("actor_staff_id").alias("created_by_staff_id"),
        F.col("requested_at").alias("created_at"))
    settled = checkout_appointments_from(accepted, meta, t)
    payment_rows = result.select(
        stable_id(F.col("request_id"), F.col("tender_index"), kind="payment").alias("id"),
        "appointment_id", F.lit(None).cast("string").alias("customer_id"), "amount", "tip_amount",
        "tax_amount", "method", "status", F.lit(None).cast("string").alias("reference_no"),
        F.lit(None).cast("string").alias("notes"), F.lit(None).cast("string").alias("note"), "paid_at",
        F.lit(None).cast("string").alias("created_by_staff_id"), "gift_card_id",
        F.col("paid_at").alias("created_at"), F.col("paid_at").alias("updated_at"))
    return Applied(result, rejected, {
        "payments_new": result, "gift_card_transactions_new": ledger, "settled_visits": settled,
        "payments": t.payments.unionByName(payment_rows),
        "gift_card_transactions": t.gift_card_transactions.unionByName(ledger),
        "gift_cards": cards_after(t.gift_cards, ledger),
        "appointments": visits_after(t.appointments, settled)})


def visits_after(visits: DataFrame, settled: DataFrame) -> DataFrame:
    """Visits with the settled ones paid and completed at their checkout totals."""
    s = settled.select(*[F.col(c).alias(f"s_{c}") for c in settled.columns])
    j = visits.join(s, visits["id"] == F.col("s_appointment_id"), "left")
    hit = F.col("s_appointment_id").isNotNull()
    swap = {"payment_status": "s_payment_status", "status": "s_status", "tax_total": "s_tax_total",
            "tip_total": "s_tip_total", "grand_total": "s_grand_total", "actual_end_at": "s_actual_end_at"}
    return j.select(*[F.when(hit, F.col(swap[n])).otherwise(visits[n]).alias(n) if n in swap else visits[n]
                      for n in visits.columns])


def checkout_appointments_from(accepted: DataFrame, meta: DataFrame, t: Tables) -> DataFrame:
    visits = t.appointments.select(F.col("id").alias("a_id"), "service_total")
    first = accepted.select("request_id").distinct().join(meta, "request_id")
    return first.join(visits, F.col("target_id") == F.col("a_id")).select(
        F.col("target_id").alias("appointment_id"), F.col("request_id").alias("settled_by_request_id"),
        F.lit("PAID").alias("payment_status"), F.lit("COMPLETED").alias("status"), "service_total",
        F.col("tax").alias("tax_total"), F.col("tip").alias("tip_total"), "grand_total",
        F.coalesce(F.col("v_actual_end_at"), F.col("requested_at")).alias("actual_end_at"))


def checkout_appointments(t: Tables) -> DataFrame:
    """The visits as settled by accepted checkouts."""
    return settle_checkouts(t).tables["settled_visits"]
