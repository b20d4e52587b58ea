"""Supply catalog, bill of materials and the supply forecast.

Supplies exist only through requests: `ingest_supplies` creates them,
`patch_supplies` edits them (the only way stock changes), and
`upsert_service_supplies` maintains how much of each supply one service uses.
Usage is estimated from completed lines: lines are counted per service first,
then joined to the bill of materials (aggregate before join).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlor.functions import rules as R
from parlor.functions.patching import Applied, fold_fields, merged
from parlor.operators.owner import _ranked
from parlor.sources import requests as Q
from parlor.sources.tables import Tables

QTY = "decimal(12,4)"
USED = "decimal(24,8)"

_TEXT_FIELDS = ("name", "sku", "category", "unit", "brand", "note")
_AMOUNT_FIELDS = {"cost_per_unit": "costPerUnit", "stock_on_hand": "stockOnHand",
                  "reorder_level": "reorderLevel", "reorder_qty": "reorderQty"}
_BODY = {**{f: Q.TEXT for f in _TEXT_FIELDS}, **{v: Q.NUM for v in _AMOUNT_FIELDS.values()},
         "isActive": Q.BOOL}

SUPPLY_COLUMNS = ("supply_id", "name", "sku", "category", "unit", "brand", "cost_per_unit",
                  "stock_on_hand", "reorder_level", "reorder_qty", "note")


def _qty(c: Column) -> Column:
    return F.round(F.coalesce(c, F.lit(0)), 4).try_cast(QTY)


def _amount_too_large(*names: str) -> Column:
    return R.overflows(*[(Q.field(name), _qty(Q.field(name))) for name in names])


def ingest_supplies(t: Tables) -> Applied:
    """Create supplies; name then unit are required; amounts default to 0."""
    cmds = Q.body_fields(Q.commands(t.api_requests, "create_supply"), _BODY)
    reason = Q.first_failure((~Q.given("name"), "MISSING_NAME"), (~Q.given("unit"), "MISSING_UNIT"),
                             (_amount_too_large(*_AMOUNT_FIELDS.values()), "INVALID_NUMBER"))
    cmds = cmds.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    ok = F.col("accepted")

    def keep(c: Column) -> Column:
        return F.when(ok, c)

    result = cmds.select(
        "request_id", "accepted", "reason",
        keep(F.col("target_id")).alias("supply_id"),
        *[keep(Q.field(f)).alias(f) for f in ("name", "sku", "category", "unit", "brand")],
        *[keep(_qty(Q.field(src))).alias(dst) for dst, src in _AMOUNT_FIELDS.items()],
        keep(Q.field("note")).alias("note"),
        keep(F.lit(True)).alias("is_active"),
    )
    supplies = cmds.filter(ok).select(
        F.col("target_id").alias("id"),
        *[Q.field(f).alias(f) for f in _TEXT_FIELDS if f != "note"],
        *[_qty(Q.field(src)).alias(dst) for dst, src in _AMOUNT_FIELDS.items()],
        Q.field("note").alias("note"),
        F.lit(True).alias("is_active"),
        F.col("requested_at").alias("created_at"),
        F.col("requested_at").alias("updated_at"),
    )
    return Applied(result, Q.rejects(cmds), {"supplies": supplies})


def supplies_table(t: Tables) -> DataFrame:
    """The supplies table: given in the bundle, else built from create requests."""
    return t.supplies if t.has("supplies") else ingest_supplies(t).tables["supplies"]


def patch_supplies(t: Tables, supplies: DataFrame | None = None) -> Applied:
    """Present non-null fields overwrite, in request order; nothing can be cleared."""
    supplies = supplies if supplies is not None else supplies_table(t)
    cmds = Q.body_fields(Q.commands(t.api_requests, "patch_supply"), _BODY)
    known = supplies.select(F.col("id").alias("k_id"))
    cmds = (cmds.join(known, F.col("target_id") == F.col("k_id"), "left")
            .withColumn("reason", Q.first_failure(
                (F.col("k_id").isNull(), "NOT_FOUND"),
                (_amount_too_large(*_AMOUNT_FIELDS.values()), "INVALID_NUMBER"))))
    ok = cmds.filter(F.col("reason").isNull())
    fields = {f: (Q.field(f), Q.field(f).isNotNull()) for f in _TEXT_FIELDS}
    fields.update({dst: (_qty(Q.field(src)), Q.field(src).isNotNull())
                   for dst, src in _AMOUNT_FIELDS.items()})
    fields["is_active"] = (Q.field("isActive"), Q.field("isActive").isNotNull())
    folded = fold_fields(ok, "target_id", Q.order_key(), fields)
    cols = list(_TEXT_FIELDS) + list(_AMOUNT_FIELDS) + ["is_active"]
    patched = supplies.join(folded, supplies["id"] == folded["target_id"], "left")
    new = patched.select(
        "id", *[merged(c, supplies[c]).alias(c) for c in cols],
        "created_at",
        F.coalesce(F.col("last_at"), supplies["updated_at"]).alias("updated_at"),
        F.coalesce(F.col("commands"), F.lit(0)).alias("patch_count"),
    )
    result = new.select(F.col("id").alias("supply_id"), *SUPPLY_COLUMNS[1:], "is_active",
                        "patch_count")
    return Applied(result, Q.rejects(cmds), {"supplies": new.drop("patch_count")})


def current_supplies(t: Tables) -> DataFrame:
    """Supplies after creation and all patches."""
    return patch_supplies(t).tables["supplies"]


def list_supplies(t: Tables) -> DataFrame:
    """Active supplies by name."""
    s = current_supplies(t).filter(R.is_true("is_active"))
    return (s.select(F.col("id").alias("supply_id"), *SUPPLY_COLUMNS[1:])
            .orderBy("name", "supply_id"))


def upsert_service_supplies(t: Tables, supplies: DataFrame | None = None) -> Applied:
    """Upsert the bill of materials on (service, supply); the last request's values win."""
    supplies = supplies if supplies is not None else supplies_table(t)
    body = {"serviceId": Q.TEXT, "supplyId": Q.TEXT, "qtyPerService": Q.NUM, "wastePct": Q.NUM,
            "note": Q.TEXT}
    cmds = Q.body_fields(Q.commands(t.api_requests, "upsert_service_supply"), body)
    waste = F.round(F.coalesce(Q.field("wastePct"), F.lit(0)), 4).try_cast("decimal(8,4)")
    cmds = (cmds.withColumn("service_id", Q.field("serviceId"))
                .withColumn("supply_id", Q.field("supplyId")))
    svc = t.services.select(F.col("id").alias("svc_id"))
    sup = supplies.select(F.col("id").alias("sup_id"))
    cmds = (cmds.join(svc, F.col("service_id") == F.col("svc_id"), "left")
                .join(sup, F.col("supply_id") == F.col("sup_id"), "left")
                .withColumn("reason", Q.first_failure(
                    (F.col("svc_id").isNull(), "UNKNOWN_SERVICE"),
                    (F.col("sup_id").isNull(), "UNKNOWN_SUPPLY"),
                    (_amount_too_large("qtyPerService") | R.overflows((Q.field("wastePct"), waste)), "INVALID_NUMBER"))))
    ok = cmds.filter(F.col("reason").isNull())
    order = Q.order_key()
    last = F.max_by(F.struct(
        _qty(Q.field("qtyPerService")).alias("qty_per_service"),
        waste.alias("waste_pct"),
        Q.field("note").alias("note")), order)
    bom = (ok.groupBy("service_id", "supply_id")
           .agg(last.alias("v"), F.min("requested_at").alias("created_at"),
                F.max("requested_at").alias("updated_at"))
           .select("service_id", "supply_id", "v.qty_per_service", "v.waste_pct", "v.note",
                   "created_at", "updated_at"))
    return Applied(bom, Q.rejects(cmds), {"service_supply_usage": bom})


def bill_of_materials(t: Tables) -> DataFrame:
    if t.has("service_supply_usage"):
        return t.service_supply_usage
    return upsert_service_supplies(t).tables["service_supply_usage"]


def supply_usage(t: Tables, lo: dt.date, hi: dt.date) -> DataFrame:
    """Per supply, completed-line count x quantity x (1 + waste), exact."""
    completed = (t.appointments.filter(R.date_in("appointment_date", lo, hi)
                                       & (F.col("status") == "COMPLETED"))
                 .select(F.col("id").alias("v_id")))
    counts = (t.appointment_services.filter(R.active_line("status") & F.col("service_id").isNotNull())
              .join(completed, F.col("appointment_id") == F.col("v_id"), "left_semi")
              .groupBy("service_id").agg(F.count(F.lit(1)).alias("n")))
    bom = bill_of_materials(t)
    used = (bom.join(counts, "service_id", "inner")
            .withColumn("q", F.col("n").cast("decimal(12,0)") * F.col("qty_per_service")
                        * (F.lit(1) + F.col("waste_pct")).cast("decimal(9,4)")))
    return used.groupBy("supply_id").agg(F.sum("q").cast(USED).alias("used_qty"))


def supply_forecast(t: Tables, lo: dt.date, hi: dt.date) -> DataFrame:
    """Every active supply with estimated use, cost, low-stock flag and days of stock left."""
    days = max((hi - lo).days + 1, 1)
    s = current_supplies(t).filter(R.is_true("is_active"))
    f = s.join(supply_usage(t, lo, hi), s["id"] == F.col("supply_id"), "left")
    used = F.coalesce(F.col("used_qty"), F.lit(0).cast(USED)).cast(USED)
    cost = F.round(used * F.col("cost_per_unit"), 2).cast(R.SUM)
    days_left = F.when(used > 0, F.round(
        (F.col("stock_on_hand") * F.lit(days).cast("decimal(10,0)")).cast("decimal(24,4)") / used, 1)
        .cast("decimal(14,1)"))
    out = f.select(F.col("id").alias("supply_id"), "name", "unit", "stock_on_hand",
                   "reorder_level", "cost_per_unit", used.alias("used_qty"),
                   cost.alias("usage_cost"),
                   (F.col("stock_on_hand") <= F.col("reorder_level")).alias("is_low_stock"),
                   days_left.alias("days_left"))
    return out.orderBy(F.col("is_low_stock").desc(), F.col("usage_cost").desc(),
                       F.col("name").asc(), F.col("supply_id").asc())


def top_consumed_supplies(t: Tables, lo: dt.date, hi: dt.date, k: int = 10) -> DataFrame:
    """Active supplies with a usage row, by usage cost then quantity."""
    s = current_supplies(t).filter(R.is_true("is_active"))
    f = s.join(supply_usage(t, lo, hi), s["id"] == F.col("supply_id"), "inner")
    f = f.withColumn("usage_cost", F.round(F.col("used_qty") * F.col("cost_per_unit"), 2).cast(R.SUM))
    order =[F.col("usage_cost").desc(), F.col("used_qty").desc(), F.col("supply_id").asc()]
    return _ranked(f, order, k).select("rank", "supply_id", "name", "unit", "used_qty",
                                       "usage_cost")


def supply_summary(t: Tables, lo: dt.date, hi: dt.date) -> dict[str, DataFrame]:
    return {"usage": supply_usage(t, lo, hi), "forecast": supply_forecast(t, lo, hi),
            "top_consumed": top_consumed_supplies(t, lo, hi)}
