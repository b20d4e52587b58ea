"""Small typed tables built from dicts, for tests. Every row here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

from parlor.sources import schemas
from parlor.sources.tables import Tables

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def money(v) -> Decimal:
    return Decimal(str(v)).quantize(Decimal("0.01"))


def frame(spark, table: str, rows: list[dict]):
    schema = schemas.EXPORTED.get(table) or schemas.DERIVED[table]
    names = [f.name for f in schema.fields]
    unknown = {k for r in rows for k in r} - set(names)
    assert not unknown, f"unknown columns for {table}: {unknown}"
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


EMPTY = ("staff", "services", "customers", "appointments", "appointment_participants",
         "appointment_services", "payments", "gift_cards", "gift_card_transactions",
         "service_commissions", "payroll_periods", "api_requests")


def tables(spark, **rows: list[dict]) -> Tables:
    """A bundle where every table not given is empty."""
    frames = {name: frame(spark, name, rows.get(name, [])) for name in EMPTY}
    return Tables(spark, None, frames)


_seq = iter(range(1, 10**9))


def request(kind: str, body: dict | None = None, target: str | None = None, at: str = "2025-01-20T09:00:00",
            rid: int | None = None, received: str | None = None, actor: str | None = None) -> dict:
    return {"request_id": rid if rid is not None else next(_seq), "requested_at": ts(at),
            "received_at": ts(received or at), "kind": kind, "target_id": target,
            "actor_staff_id": actor, "body": json.dumps(body or {})}


def visit(vid: str, date: str = "2024-12-14", status: str = "COMPLETED", total=0, grand=None,
          **extra) -> dict:
    row = {"id": vid, "appointment_date": dt.date.fromisoformat(date),
           "start_at": ts(f"{date}T10:00:00"), "end_at": ts(f"{date}T11:00:00"), "status": status,
           "payment_status": "UNPAID", "service_total": money(total),
           "grand_total": money(total if grand is None else grand), "tax_total": money(0),
           "tip_total": money(0), "discount_total": money(0), "is_active": True,
           "created_at": ts(f"{date}T08:00:00"), "updated_at": ts(f"{date}T08:00:00")}
    row.update(extra)
    return row


def line(lid: str, vid: str, price=0, status: str | None = "SCHEDULED", **extra) -> dict:
    row = {"id": lid, "appointment_id": vid, "price_snapshot": money(price), "status": status,
           "service_name_snapshot": "Manicure", "duration_min_snapshot": 30,
           "supply_charge_snapshot": money(0), "is_upsell": False,
           "created_at": ts("2024-12-01T08:00:00"), "updated_at": ts("2024-12-01T08:00:00")}
    row.update(extra)
    return row


def write_tables(spark, folder: str, t: Tables) -> str:
    """Write a bundle as one Parquet file per table under `folder`."""
    for name in EMPTY:
        t[name].coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
