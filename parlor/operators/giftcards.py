"""Gift cards: issuing with unguessable codes, redemption, statements, lookups and liability.

Redemption depends on the order once a card runs short: with balance 100,
requests of 60, 50 and 40 are accepted, rejected, accepted; a running sum would
reject the third. Until then running sums decide, so that many tasks share a
busy card; the requests from there on are folded in order (see
`parlor.functions.folds`).
"""

from __future__ import annotations

import hmac
from collections.abc import Callable
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlor.functions import rules as R
from parlor.functions.asof import totals_before
from parlor.functions.folds import dec, sorted_fold
from parlor.functions.patching import Applied, stable_id
from parlor.functions.steps import written
from parlor.sources import requests as Q
from parlor.sources.tables import Tables

# Redemption code alphabet: 32 symbols without I, O, 0 and 1.
CODE_ALPHABET = "ABCDEFGHJKLMNPQRSTUVWXYZ23456789"
CODE_PREFIX = "GC-"
CODE_SYMBOLS = 8

MONEY = T.DecimalType(12, 2)


# ---------------------------------------------------------------- codes

def code_drawer(secret: str) -> Callable[[Column, Column], Column]:
    """A function (card id, attempt) -> code, keyed with `secret`.

    The key travels inside the function and so stays out of plans and event logs.
    """
    def code(card: str, attempt: int) -> str:
        number = int.from_bytes(hmac.digest(secret.encode(), f"{attempt}|{card}".encode(), "sha256"))
        return CODE_PREFIX + "".join(CODE_ALPHABET[number >> 5 * i & 31] for i in range(CODE_SYMBOLS))

    def codes(cards: pd.Series, attempts: pd.Series) -> pd.Series:
        return pd.Series([code(*drawn) for drawn in zip(cards, attempts)], dtype=object)

    return F.pandas_udf(codes, "string")


def assign_gift_card_codes(t: Tables, cards: DataFrame, secret: str,
                           drawer: Callable[[str], Callable[[Column, Column], Column]] = code_drawer) -> DataFrame:
    """A unique code per new card, never one already in use; cards without an id get none.

    Every card draws one code. Those whose code is in use or went to another
    card draw again, until each has its own.
    """
    draw, used, won = drawer(secret), t.gift_cards.select("code"), []
    waiting, attempt = cards.select("gift_card_id").where("gift_card_id is not null").distinct(), 0
    while True:
        drawn = written(waiting.select("gift_card_id", draw(F.col("gift_card_id"), F.lit(attempt)).alias("code")), "drawn-codes")
        free = drawn.join(used, "code", "left_anti")
        won.append(written(free.groupBy("code").agg(F.min("gift_card_id").alias("gift_card_id")), "won-codes"))
        waiting, attempt = drawn.join(won[-1], "gift_card_id", "left_anti"), attempt + 1
        if waiting.isEmpty():
            return reduce(DataFrame.unionByName, won).select("gift_card_id", "code")
        used = used.unionByName(won[-1].select("code"))


# ---------------------------------------------------------------- issuing

def issue_requests(t: Tables) -> DataFrame:
    cmds = Q.body_fields(Q.commands(t.api_requests, "issue_gift_card"),
                         {"initialBalance": Q.NUM, "customerId": Q.TEXT, "expiresAt": Q.TEXT,
                          "notes": Q.TEXT})
    cust = t.customers.select(F.col("id").alias("c_id"))
    cmds = cmds.join(cust, Q.field("customerId") == F.col("c_id"), "left")
    amount = Q.field("initialBalance")
    return cmds.withColumn("reason", Q.first_failure(
        (R.to_money(amount).isNull() | (amount <= 0), "INVALID_AMOUNT"),
        (Q.field("customerId").isNotNull() & F.col("c_id").isNull(), "UNKNOWN_CUSTOMER"),
    )).withColumn("amount", R.to_money(amount))


def issued_cards(t: Tables) -> DataFrame:
    """Cards made by accepted issue requests (without codes)."""
    ok = issue_requests(t).filter(F.col("reason").isNull())
    return ok.select(
        F.col("target_id").alias("gift_card_id"), "request_id",
        Q.field("customerId").alias("customer_id"), F.col("amount").alias("initial_balance"),
        F.col("amount").alias("remaining_balance"), F.lit("ACTIVE").alias("status"),
        F.col("requested_at").alias("purchased_at"),
        Q.field("expiresAt").try_cast("timestamp").alias("expires_at"),
        F.col("actor_staff_id").alias("created_by_staff_id"), Q.field("notes").alias("notes"))


def issue_report(t: Tables) -> DataFrame:
    """Per issue request, whether it is accepted and the card that it makes."""
    ok = F.col("reason").isNull()
    return issue_requests(t).select(
        "request_id", ok.alias("accepted"), "reason",
        F.when(ok, F.col("target_id")).alias("gift_card_id"),
        F.when(ok, Q.field("customerId")).alias("customer_id"),
        F.when(ok, F.col("amount")).alias("initial_balance"),
        F.when(ok, F.col("amount")).alias("remaining_balance"),
        F.when(ok, F.lit("ACTIVE")).alias("status"),
        F.when(ok, F.col("requested_at")).alias("purchased_at"),
        F.when(ok, Q.field("expiresAt").try_cast("timestamp")).alias("expires_at"))


def issue_gift_cards(t: Tables, secret: str) -> Applied:
    """An ACTIVE card with its full balance and an ISSUE ledger entry per accepted request."""
    cards = issued_cards(t)
    stored = t.gift_cards.select(F.col("id").alias("gift_card_id"))
    cards = cards.join(stored, "gift_card_id", "left_anti")
    codes = assign_gift_card_codes(t, cards, secret)
    new_cards = cards.join(codes, "gift_card_id", "inner").select(
        F.col("gift_card_id").alias("id"), "code", "customer_id", "initial_balance",
        "remaining_balance", "status", "notes", "purchased_at", "expires_at",
        "created_by_staff_id", F.col("purchased_at").alias("created_at"),
        F.col("purchased_at").alias("updated_at"))
    ledger = cards.select(
        stable_id(F.col("gift_card_id"), kind="issue").alias("id"), "gift_card_id",
        F.lit(None).cast("string").alias("appointment_id"), F.lit("ISSUE").alias("transaction_type"),
        F.col("initial_balance").alias("amount"), F.lit(0).cast("decimal(12,2)").alias("balance_before"),
        F.col("initial_balance").alias("balance_after"), F.lit(None).cast("string").alias("note"),
        "created_by_staff_id", F.col("purchased_at").alias("created_at"))
    return Applied(issue_report(t), Q.rejects(issue_requests(t)), {
        "gift_cards": t.gift_cards.unionByName(new_cards),
        "gift_card_transactions": t.gift_card_transactions.unionByName(ledger),
        "codes": codes,
    })


# ---------------------------------------------------------------- redemption

REDEMPTION_OUT = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("gift_card_id", T.StringType()),
    T.StructField("accepted", T.BooleanType()), T.StructField("reason", T.StringType()),
    T.StructField("amount", MONEY), T.StructField("balance_before", MONEY),
    T.StructField("balance_after", MONEY), T.StructField("status_after", T.StringType()),
])


def _redeem_step(state: dict | None, row: dict) -> tuple[dict, dict]:
    """One redemption request against the card's running state."""
    if state is None:
        state = {"balance": dec(row["c_balance"]), "status": row["c_status"]}
    amount = dec(row["amount"])
    before = state["balance"]
    if amount is None or amount <= 0:
        reason = "INVALID_AMOUNT"
    elif state["status"] != "ACTIVE":
        reason = "NOT_ACTIVE"
    elif row["expired"]:
        reason = "EXPIRED"
    elif amount > before:
        reason = "INSUFFICIENT_BALANCE"
    else:
        reason = None
    if reason is None:
        state["balance"] = before - amount
        if state["balance"] == 0:
            state["status"] = "USED"
    out = {"request_id": row["request_id"], "gift_card_id": row["gift_card_id"],
           "accepted": reason is None, "reason": reason, "amount": amount,
           "balance_before": before, "balance_after": state["balance"],
           "status_after": state["status"]}
    return out, state


def card_states(t: Tables) -> DataFrame:
    """Cards redeemable by id: stored cards, and issued ones from their issue time."""
    made = issued_cards(t).select(F.col("gift_card_id").alias("i_id"), F.col("purchased_at").alias("i_at"))
    stored = t.gift_cards.join(made, (F.col("id") == F.col("i_id")) & (F.col("purchased_at") == F.col("i_at")), "left")
    exported = stored.select(F.col("id").alias("c_id"), F.col("remaining_balance").alias("c_balance"),
                             F.col("status").alias("c_status"), F.col("expires_at").alias("c_expires"),
                             F.col("i_at").alias("c_from"))
    issued = issued_cards(t).select(F.col("gift_card_id").alias("c_id"),
                                    F.col("initial_balance").alias("c_balance"),
                                    F.col("status").alias("c_status"),
                                    F.col("expires_at").alias("c_expires"),
                                    F.col("purchased_at").alias("c_from"))
    issued = issued.join(exported.select(F.col("c_id").alias("x")), F.col("c_id") == F.col("x"),
                         "left_anti")
    return exported.unionByName(issued)


def redemption_requests(t: Tables) -> DataFrame:
    cmds = Q.body_fields(Q.commands(t.api_requests, "redeem_gift_card"),
                         {"amount": Q.NUM, "appointmentId": Q.TEXT, "note": Q.TEXT})
    return cmds.select("request_id", "requested_at", "actor_staff_id",
                       F.col("target_id").alias("gift_card_id"),
                       R.to_money(Q.field("amount")).alias("amount"),
                       Q.field("appointmentId").alias("appointment_id"), Q.field("note").alias("note"))


def _decide(requests: DataFrame) -> DataFrame:
    """Verdicts on requests to known cards, as `_redeem_step` gives them one after another.

    While the draws that the starting balance allows stay below it together,
    each of them succeeds. Only requests from the first that reaches it on
    depend on earlier verdicts.
    """
    active = F.coalesce(F.col("c_status") == "ACTIVE", F.lit(False))
    reason = Q.first_failure(
        (F.col("amount").isNull() | (F.col("amount") <= 0), "INVALID_AMOUNT"), (~active, "NOT_ACTIVE"),
        (F.col("expired"), "EXPIRED"), (F.col("amount") > F.col("c_balance"), "INSUFFICIENT_BALANCE"))
    drawn = F.when(F.col("reason").isNull(), F.col("amount")).otherwise(F.lit(0).cast(MONEY))
    summed = totals_before(requests.withColumn("reason", reason).withColumn("drawn", drawn), "gift_card_id", ["drawn"])
    before = (F.col("c_balance") - F.col("drawn_before")).cast(MONEY)
    summed = written(summed.withColumn("sure", ~active | F.coalesce(before > F.col("drawn"), F.lit(False)))
                     .withColumn("c_balance", before), "redemptions")
    sure = summed.where("sure").select(
        "request_id", "gift_card_id", F.col("reason").isNull().alias("accepted"), "reason", "amount",
        F.col("c_balance").alias("balance_before"), (F.col("c_balance") - F.col("drawn")).cast(MONEY).alias("balance_after"),
        F.col("c_status").alias("status_after"))
    late = summed.where("not sure").select("request_id", "requested_at", "gift_card_id", "amount", "c_balance", "c_status", "expired")
    return sure.unionByName(sorted_fold(late, "gift_card_id", ["requested_at", "request_id"], REDEMPTION_OUT, _redeem_step))


def redeem_gift_cards(t: Tables, secret: str | None = None) -> Applied:
    """Redeem in request order per card; no partial redemption; USED at zero.

    With the code secret, the new version of `gift_cards` includes the cards
    that the same log issues.
    """
    cmds = redemption_requests(t)
    joined = cmds.join(card_states(t), F.col("gift_card_id") == F.col("c_id"), "left")
    known = F.col("c_id").isNotNull() & (F.col("c_from").isNull()
                                         | (F.col("c_from") <= F.col("requested_at")))
    unknown = joined.filter(~known).select(
        "request_id", "gift_card_id", F.lit(False).alias("accepted"),
        F.when(F.col("amount").isNull() | (F.col("amount") <= 0), F.lit("INVALID_AMOUNT"))
        .otherwise(F.lit("NOT_FOUND")).alias("reason"),
        "amount", F.lit(None).cast(MONEY).alias("balance_before"),
        F.lit(None).cast(MONEY).alias("balance_after"), F.lit(None).cast("string").alias("status_after"))
    expired = F.coalesce(F.col("c_expires") < F.col("requested_at"), F.lit(False))
    folded = _decide(joined.filter(known).select("request_id", "requested_at", "gift_card_id", "amount", "c_balance",
                                                 "c_status", expired.alias("expired")))
    result = folded.unionByName(unknown)
    accepted = (folded.filter("accepted").alias("r")
                .join(cmds.select("request_id", "appointment_id", "note", "actor_staff_id",
                                  "requested_at"), "request_id"))
    ledger = accepted.select(
        stable_id(F.col("request_id"), kind="redeem").alias("id"), "gift_card_id", "appointment_id",
        F.lit("REDEEM").alias("transaction_type"), "amount", "balance_before", "balance_after", "note",
        F.col("actor_staff_id").alias("created_by_staff_id"), F.col("requested_at").alias("created_at"))
    cards = t.gift_cards if secret is None else issue_gift_cards(t, secret).tables["gift_cards"]
    return Applied(result, result.filter(~F.col("accepted")).select("request_id", "reason"),
                   {"gift_card_transactions": t.gift_card_transactions.unionByName(ledger),
                    "gift_cards": cards_after(cards, ledger), "redemptions": ledger})


def cards_after(cards: DataFrame, ledger: DataFrame) -> DataFrame:
    """Cards with the balance that new redemptions leave, which is the lowest; USED at zero."""
    last = ledger.groupBy(F.col("gift_card_id").alias("u_id")).agg(
        F.min("balance_after").alias("u_balance"), F.max("created_at").alias("u_at"))
    j = cards.join(last, cards["id"] == F.col("u_id"), "left")
    hit = F.col("u_id").isNotNull()
    return j.select(*[
        F.when(hit, F.col("u_balance")).otherwise(cards[n]).alias(n) if n == "remaining_balance" else
        F.when(hit & (F.col("u_balance") == 0), F.lit("USED")).otherwise(cards[n]).alias(n) if n == "status" else
        F.when(hit, F.col("u_at")).otherwise(cards[n]).alias(n) if n == "updated_at" else cards[n]
        for n in cards.columns])


# ---------------------------------------------------------------- statements and lookups

def gift_card_statements(t: Tables) -> DataFrame:
    """Each card with its ledger entries, newest first (empty array without entries)."""
    entries = t.gift_card_transactions.select(
        "gift_card_id", F.struct(F.col("created_at").alias("k_at"), F.col("id").alias("k_id"),
                                 F.col("id").alias("transaction_id"), "transaction_type", "amount",
                                 "balance_before", "balance_after", "appointment_id",
                                 "created_at").alias("e"))
    per_card = entries.groupBy(F.col("gift_card_id").alias("g_id")).agg(
        F.sort_array(F.collect_list("e"), asc=False).alias("es"))
    c = t.gift_cards.join(per_card, t.gift_cards["id"] == F.col("g_id"), "left")
    tx = F.transform(F.coalesce(F.col("es"), F.array()), lambda e: F.struct(
        e["transaction_id"].alias("transaction_id"), e["transaction_type"].alias("transaction_type"),
        e["amount"].alias("amount"), e["balance_before"].alias("balance_before"),
        e["balance_after"].alias("balance_after"), e["appointment_id"].alias("appointment_id"),
        e["created_at"].alias("created_at")))
    return c.select(F.col("id").alias("gift_card_id"), "code", "customer_id", "initial_balance",
                    "remaining_balance", "status", "purchased_at", "expires_at",
                    tx.alias("transactions"))


def lookup_gift_card_codes(t: Tables) -> DataFrame:
    """Resolve lookup requests by exact code (case and spaces matter)."""
    cmds = Q.body_fields(Q.commands(t.api_requests, "lookup_gift_card"), {"code": Q.TEXT})
    cards = (t.gift_cards.groupBy(F.col("code").alias("k_code"))
             .agg(F.min_by(F.struct(F.col("id").alias("gift_card_id"), "status", "remaining_balance"),
                           "id").alias("c")))
    j = cmds.join(cards, Q.field("code") == F.col("k_code"), "left")
    return j.select("request_id", Q.field("code").alias("code"), F.col("k_code").isNotNull().alias("found"),
                    F.col("c.gift_card_id").alias("gift_card_id"), F.col("c.status").alias("status"),
                    F.col("c.remaining_balance").alias("remaining_balance"))
