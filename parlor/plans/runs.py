"""Writing what a command job produces.

A run writes its report, its rejected requests and every new table version
to a fresh folder of its own; it never overwrites a path it reads. Facts are
sorted by their business date within files so that date filters skip row
groups on later reads.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from parlor.functions.patching import Applied
from parlor.operators import bookings as B
from parlor.operators import checkout as K
from parlor.operators import commissions as C
from parlor.operators import giftcards as G
from parlor.operators import master as M
from parlor.operators import payroll as P
from parlor.operators import supplies as U
from parlor.sources import schemas
from parlor.sources.tables import Tables, read_table

# Column each written table is sorted by within its files.
SORT_KEYS = {
    "appointments": "appointment_date",
    "payments": "paid_at",
    "gift_card_transactions": "created_at",
    "service_commissions": "created_at",
    "api_requests": "requested_at",
}


def write_frame(df: DataFrame, path: str, table: str | None = None) -> None:
    key = SORT_KEYS.get(table or "")
    if key and key in df.columns:
        df = df.sortWithinPartitions(key)
    df.write.mode("errorifexists").parquet(path)


def write_outputs(applied: Applied, out_dir: str) -> dict[str, str]:
    """Write `result`, `rejects` and each table of `applied` under `out_dir`; return the paths."""
    paths = {"result": os.path.join(out_dir, "result.parquet")}
    write_frame(applied.result, paths["result"])
    if applied.rejects is not None:
        paths["rejects"] = os.path.join(out_dir, "rejects.parquet")
        write_frame(applied.rejects, paths["rejects"])
    for name, frame in applied.tables.items():
        paths[name] = os.path.join(out_dir, "tables", f"{name}.parquet")
        write_frame(frame, paths[name], name)
    return paths


# ---------------------------------------------------------------- the whole request log

def _payroll(t: Tables) -> Applied:
    state = P.payroll_state(t)
    locked = P.lock_payroll(t)
    return Applied(state.payslips, state.rejects, {
        "payroll_staff": state.payslips, "payroll_periods": state.periods,
        "service_commissions": locked.tables["service_commissions"]})


def request_log_steps(secret: str) -> list[tuple[str, Callable[[Tables], Applied]]]:
    """The command jobs in the order their kinds apply: master data, bookings, lines,
    lifecycle, gift cards, checkout, commissions, payroll."""
    return [
        ("customers_created", M.ingest_customers), ("customers_patched", M.patch_customers),
        ("staff_created", M.ingest_staff), ("staff_patched", M.patch_staff),
        ("services_created", M.ingest_services), ("services_patched", M.patch_services),
        ("archived", M.archive_entities),
        ("supplies_created", U.ingest_supplies),
        ("supplies_patched", lambda t: U.patch_supplies(t, t.supplies)),
        ("bill_of_materials", lambda t: U.upsert_service_supplies(t, t.supplies)),
        ("bookings", B.ingest_bookings), ("lines_added", B.add_service_lines),
        ("lines_patched", B.patch_service_lines), ("lines_canceled", B.cancel_service_lines),
        ("lines_completed", B.complete_service_lines), ("lines_reassigned", B.reassign_service_lines),
        ("lifecycle", B.apply_lifecycle_events),
        ("cards_issued", lambda t: G.issue_gift_cards(t, secret)), ("cards_redeemed", lambda t: G.redeem_gift_cards(t, secret)),
        ("checkouts", K.settle_checkouts), ("commissions", C.accrue_commissions),
        ("payroll", _payroll),
    ]


def apply_request_log(spark: SparkSession, location: str, out_dir: str, secret: str) -> Tables:
    """Apply every kind of request in order, each step reading the tables the last one wrote.

    Each step writes its report, rejects and changed tables under
    `<out_dir>/<step>/`; the next step reads them back, so lineage stays short
    and a failed run can resume from the last finished step's folder.
    """
    t = Tables(spark, location)
    known = set(schemas.EXPORTED) | set(schemas.DERIVED)
    for step, job in request_log_steps(secret):
        applied = job(t)
        tables = {k: v for k, v in applied.tables.items() if k in known}
        step_dir = os.path.join(out_dir, step)
        write_outputs(Applied(applied.result, applied.rejects, tables), step_dir)
        t = t.replace(**{name: read_table(spark, os.path.join(step_dir, "tables"), name)
                         for name in tables})
    return t
