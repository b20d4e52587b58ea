"""Bookings and their service lines: validation, ingest, calendar, totals and line commands.

A booking request nests participants, each with service lines. Nested objects
are parsed in two steps: the arrays are read as raw JSON text per element, and
each element is then parsed on its own, so that an absent field and an
explicit null stay distinguishable at every level.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlor.functions import rules as R
from parlor.functions.patching import Applied, fold_fields, merged, named_rows, stable_id
from parlor.session import require_checkpoint_dir
from parlor.sources import requests as Q
from parlor.sources.tables import Tables

_BOOKING_BODY = {
    "appointmentDate": Q.TEXT, "startAt": Q.TEXT, "endAt": Q.TEXT, "status": Q.TEXT,
    "source": Q.TEXT, "note": Q.TEXT, "receptionNote": Q.TEXT, "technicianNote": Q.TEXT,
    "customerBooked": Q.BOOL, "discount": Q.NUM, "discountNote": Q.TEXT,
    "createdByStaffId": Q.TEXT, "participants": T.ArrayType(T.StringType()),
}
_PARTICIPANT = T.StructType([T.StructField(n, t) for n, t in (
    ("customerId", Q.TEXT), ("customerName", Q.TEXT), ("customerPhone", Q.TEXT),
    ("positionNo", Q.INT), ("isVip", Q.BOOL), ("services", T.ArrayType(T.StringType())))])
_LINE = {
    "serviceId": Q.TEXT, "assignedStaffId": Q.TEXT, "assignedStaffName": Q.TEXT,
    "sequenceNo": Q.INT, "parallelGroup": Q.INT, "price": Q.NUM, "durationMin": Q.NUM,
    "supplyCharge": Q.NUM, "status": Q.TEXT, "isPrivateBooking": Q.BOOL,
    "privateBookingStaffId": Q.TEXT, "notes": Q.TEXT, "isUpsell": Q.BOOL,
}
_REASSIGNMENT = {"assignedStaffId": Q.TEXT, "assignedStaffName": Q.TEXT, "overrideReason": Q.TEXT, "overrideByStaffId": Q.TEXT}
LINE_COMMAND_BODY = _LINE | _REASSIGNMENT
_LINE_STRUCT = T.StructType([T.StructField(n, t) for n, t in _LINE.items()])


def _one_or(c: Column) -> Column:
    """Given value, with absent, null or 0 giving 1."""
    return R.to_whole(F.when(c.isNull() | (c == 0), F.lit(1)).otherwise(c))


def _obj_has(keys: Column, name: str) -> Column:
    return F.coalesce(F.array_contains(keys, F.lit(name)), F.lit(False))


# ---------------------------------------------------------------- parsing

def booking_requests(t: Tables) -> DataFrame:
    return Q.body_fields(Q.commands(t.api_requests, "create_booking"), _BOOKING_BODY)


def booking_participants(bookings: DataFrame) -> DataFrame:
    """One row per participant element: request_id, participant_index (1-based), parsed fields."""
    p = bookings.select("request_id", "requested_at", "target_id",
                        F.posexplode(Q.field("participants")).alias("pos", "raw"))
    return p.select("request_id", "requested_at", "target_id", (F.col("pos") + 1).alias("participant_index"),
                    F.from_json("raw", _PARTICIPANT).alias("p"),
                    F.json_object_keys("raw").alias("p_keys"))


def booking_line_elements(participants: DataFrame) -> DataFrame:
    """One row per line element of each participant, with its parsed fields and keys."""
    lines = participants.select("request_id", "requested_at", "target_id", "participant_index", "p", "p_keys",
                                F.posexplode(F.col("p.services")).alias("pos", "raw"))
    return lines.select("request_id", "requested_at", "target_id", "participant_index", "p", "p_keys",
                        (F.col("pos") + 1).alias("line_index"),
                        F.from_json("raw", _LINE_STRUCT).alias("l"),
                        F.json_object_keys("raw").alias("l_keys"))


SERVICE_VALUES = {"svc_id": "id", "svc_name": "name", "svc_category": "category", "svc_duration": "duration_min",
                  "svc_price": "price", "svc_supply_charge": "supply_charge"}
Catalog = Callable[[DataFrame], DataFrame]


def stored_catalog(t: Tables) -> Catalog:
    """Adds to lines with parsed fields `l` the stored service (`svc_*`) and technician (`st_id`) they name."""
    services = t.services.select(*[F.col(source).alias(name) for name, source in SERVICE_VALUES.items()])
    staff = t.staff.select(F.col("id").alias("st_id"))
    return lambda lines: (lines.join(services, F.col("l.serviceId") == F.col("svc_id"), "left")
                          .join(staff, F.col("l.assignedStaffId") == F.col("st_id"), "left"))


# ---------------------------------------------------------------- validation

def _line_number_too_large() -> Column:
    """Whether a number of parsed line fields `l` has no stored form."""
    return R.overflows(*[(F.col(f"l.{name}"), stored(F.col(f"l.{name}"))) for name, stored in (
        ("price", R.to_money), ("supplyCharge", R.to_money), ("durationMin", R.to_whole), ("sequenceNo", R.to_whole),
        ("parallelGroup", R.to_whole))])


def _failure(stage: int, a: Column, b: Column, c: Column, reason: str, cond: Column) -> Column:
    return F.when(cond, F.struct(F.lit(stage).alias("s"), a.alias("a"), b.alias("b"),
                                 c.alias("c"), F.lit(reason).alias("reason")))


def booking_verdicts(t: Tables, catalog: Catalog | None = None) -> DataFrame:
    """Per booking request: the first rule it breaks (null when accepted).

    `catalog` adds the service and technician of each line; by default the stored ones.
    """
    b = booking_requests(t)
    z = F.lit(0)
    top = b.select("request_id", "target_id", F.array(
        _failure(1, z, z, z, "MISSING_DATE", R.is_empty(Q.field("appointmentDate"))),
        _failure(2, z, z, z, "MISSING_TIMES",
                 R.is_empty(Q.field("startAt")) | R.is_empty(Q.field("endAt"))),
        _failure(3, z, z, z, "NO_PARTICIPANTS",
                 F.coalesce(F.size(Q.field("participants")), F.lit(0)) <= 0),
        _failure(5, z, z, z, "NULL_STATUS", Q.has("status") & Q.raw("status").isNull()),
        _failure(7, z, z, z, "INVALID_NUMBER", R.overflows((Q.field("discount"), R.to_money(Q.field("discount"))))),
    ).alias("f"))
    parts = booking_participants(b)
    pi = F.col("participant_index")
    part_f = parts.select("request_id", F.array(
        _failure(4, pi, F.lit(1), z, "MISSING_NAME", R.is_blank(F.col("p.customerName"))),
        _failure(4, pi, F.lit(2), z, "NO_SERVICES",
                 F.coalesce(F.size(F.col("p.services")), F.lit(0)) <= 0),
        _failure(7, pi, z, z, "INVALID_NUMBER", R.overflows((F.col("p.positionNo"), R.to_whole(F.col("p.positionNo"))))),
    ).alias("f"))
    lines = (catalog or stored_catalog(t))(booking_line_elements(parts))
    li = F.col("line_index")
    line_f = lines.select("request_id", F.array(
        _failure(4, pi, F.lit(3), li, "MISSING_SERVICE_ID", R.is_empty(F.col("l.serviceId"))),
        _failure(6, pi, li, F.lit(1), "UNKNOWN_SERVICE", F.col("svc_id").isNull()),
        _failure(6, pi, li, F.lit(2), "UNKNOWN_STAFF",
                 F.col("l.assignedStaffId").isNotNull() & F.col("st_id").isNull()),
        _failure(7, pi, li, z, "INVALID_NUMBER", _line_number_too_large()),
    ).alias("f"))
    failures = (top.select("request_id", "f").unionByName(part_f).unionByName(line_f)
                .select("request_id", F.explode("f").alias("f")).filter(F.col("f").isNotNull())
                .groupBy("request_id").agg(F.min("f").alias("first")))
    return (b.join(failures, "request_id", "left")
            .withColumn("reason", F.col("first.reason")).drop("first"))


def validate_bookings(t: Tables) -> DataFrame:
    """Rejected booking requests with the first rule each breaks."""
    v = booking_verdicts(t)
    return v.filter(F.col("reason").isNotNull()).select(
        "request_id", F.col("target_id").alias("booking_id"), "reason")


# ---------------------------------------------------------------- ingest

def line_values(lines: DataFrame) -> DataFrame:
    """Snapshots and defaults of new lines carrying parsed fields `l`, their keys `l_keys` and the catalog's values."""
    keys = F.col("l_keys")
    return lines.select(
        "*",
        F.col("l.serviceId").alias("service_id"),
        F.col("svc_name").alias("service_name_snapshot"),
        F.col("svc_category").alias("category_snapshot"),
        F.coalesce(R.to_whole("l.durationMin"), F.col("svc_duration")).alias("duration_min_snapshot"),
        R.to_money(F.coalesce(F.col("l.price"), F.col("svc_price"))).alias("price_snapshot"),
        R.to_money(F.coalesce(F.col("l.supplyCharge"), F.col("svc_supply_charge"))).alias("supply_charge_snapshot"),
        F.col("l.assignedStaffId").alias("assigned_staff_id"),
        F.col("l.assignedStaffName").alias("assigned_staff_name"),
        R.is_true(F.col("l.isPrivateBooking")).alias("is_private_booking"),
        F.col("l.privateBookingStaffId").alias("private_booking_staff_id"),
        _one_or(F.col("l.sequenceNo")).alias("sequence_no"),
        _one_or(F.col("l.parallelGroup")).alias("parallel_group"),
        F.when(_obj_has(keys, "status"), F.col("l.status")).otherwise(F.lit("SCHEDULED")).alias("status"),
        F.col("l.notes").alias("notes"),
    )


def accepted_booking_lines(t: Tables, verdicts: DataFrame | None = None, catalog: Catalog | None = None) -> DataFrame:
    """Line rows of accepted bookings with participant and line values."""
    accepted = (booking_verdicts(t) if verdicts is None else verdicts).filter(F.col("reason").isNull())
    lines = booking_line_elements(booking_participants(accepted))
    lines = line_values((catalog or stored_catalog(t))(lines))
    return lines.select(
        F.col("target_id").alias("appointment_id"), "request_id", F.col("requested_at").alias("created_at"),
        F.col("participant_index").cast("int").alias("participant_index"),
        F.col("line_index").cast("int").alias("line_index"),
        F.col("p.customerId").alias("customer_id"),
        F.col("p.customerName").alias("customer_name_snapshot"),
        F.col("p.customerPhone").alias("customer_phone_snapshot"),
        R.is_true(F.col("p.isVip")).alias("is_vip_snapshot"),
        _one_or(F.col("p.positionNo")).alias("position_no"),
        "service_id", "service_name_snapshot", "category_snapshot", "duration_min_snapshot",
        "price_snapshot", "supply_charge_snapshot", "assigned_staff_id", "assigned_staff_name",
        "is_private_booking", "private_booking_staff_id", "sequence_no", "parallel_group",
        "status", "notes",
    )


BOOKING_LINE_COLUMNS = (
    "appointment_id", "participant_index", "line_index", "customer_id", "customer_name_snapshot",
    "customer_phone_snapshot", "is_vip_snapshot", "position_no", "service_id",
    "service_name_snapshot", "category_snapshot", "duration_min_snapshot", "price_snapshot",
    "supply_charge_snapshot", "assigned_staff_id", "assigned_staff_name", "is_private_booking",
    "private_booking_staff_id", "sequence_no", "parallel_group", "status", "notes",
)


def ingest_booking_lines(t: Tables) -> DataFrame:
    """One row per line of each accepted booking, with snapshots and defaults."""
    return accepted_booking_lines(t).select(*BOOKING_LINE_COLUMNS)


def ingest_bookings(t: Tables, verdicts: DataFrame | None = None, catalog: Catalog | None = None) -> Applied:
    """Accepted bookings as visits, participants and lines with ids that survive reruns.

    `verdicts` and `catalog` stand in for `booking_verdicts` and the stored catalog.
    """
    # The log is parsed and judged once; every output reads the written verdicts and lines.
    require_checkpoint_dir(t.spark)
    verdicts = (booking_verdicts(t) if verdicts is None else verdicts).checkpoint()
    accepted = verdicts.filter(F.col("reason").isNull())
    lines = accepted_booking_lines(t, verdicts, catalog).checkpoint()
    totals = lines.groupBy("appointment_id").agg(
        F.sum("price_snapshot").alias("service_total"),
        F.max(F.col("is_private_booking")).alias("has_private"),
        F.count(F.lit(1)).alias("line_count"))
    discount = R.to_money(F.coalesce(Q.field("discount"), F.lit(0)))
    visits = accepted.select(
        F.col("target_id").alias("appointment_id"), "request_id",
        Q.field("appointmentDate").try_cast("date").alias("appointment_date"),
        Q.field("startAt").try_cast("timestamp").alias("start_at"),
        Q.field("endAt").try_cast("timestamp").alias("end_at"),
        F.when(Q.has("status"), Q.field("status")).otherwise(F.lit("SCHEDULED")).alias("status"),
        F.when(Q.has("source"), Q.field("source")).otherwise(F.lit("MANUAL")).alias("source"),
        F.lit("UNPAID").alias("payment_status"),
        F.when(Q.has("customerBooked"), Q.field("customerBooked")).otherwise(F.lit(False))
        .alias("customer_booked"),
        discount.alias("discount"),
        Q.field("createdByStaffId").alias("created_by_staff_id"),
        F.size(Q.field("participants")).cast("int").alias("participant_count"),
        F.col("requested_at").alias("created_at"),
        Q.field("note").alias("note"), Q.field("receptionNote").alias("reception_note"),
        Q.field("technicianNote").alias("technician_note"),
        Q.field("discountNote").alias("discount_note"),
    ).join(totals, "appointment_id", "left")
    service_total = F.coalesce(F.col("service_total"), F.lit(0)).cast("decimal(12,2)")
    visits = visits.select(
        "*", service_total.alias("st"),
        (service_total - F.col("discount")).cast("decimal(12,2)").alias("gt"),
        F.coalesce(F.col("has_private"), F.lit(False)).alias("hp"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("int").alias("lc"))
    result = visits.select(
        "appointment_id", "request_id", "appointment_date", "start_at", "end_at", "status",
        "source", "payment_status", "customer_booked", "discount",
        F.col("st").alias("service_total"), F.lit(0).cast("decimal(12,2)").alias("tax_total"),
        F.lit(0).cast("decimal(12,2)").alias("tip_total"), F.col("gt").alias("grand_total"),
        F.col("hp").alias("has_private_booking"), "created_by_staff_id", "participant_count",
        F.col("lc").alias("line_count"), "created_at")
    zero = F.lit(0).cast("decimal(12,2)")
    appointments = visits.select(
        F.col("appointment_id").alias("id"), "appointment_date", "start_at", "end_at", "status",
        "source", "payment_status", F.col("st").alias("service_total"), zero.alias("tax_total"),
        zero.alias("tip_total"), F.col("gt").alias("grand_total"), "discount", "discount_note",
        "customer_booked", F.col("hp").alias("has_private_booking"),
        F.lit(None).cast("timestamp").alias("checked_in_at"),
        F.lit(None).cast("timestamp").alias("actual_start_at"),
        F.lit(None).cast("timestamp").alias("actual_end_at"),
        F.lit(None).cast("string").alias("booking_code"), "note", "reception_note",
        "technician_note", "created_by_staff_id", "created_at",
        F.col("created_at").alias("updated_at"), F.lit(None).cast("string").alias("customer_id"),
        F.lit(None).cast("string").alias("staff_id"), F.lit(None).cast("string").alias("staff_name"),
        F.lit(None).cast("string").alias("notes"), zero.alias("discount_total"),
        F.lit(True).alias("is_active"))
    created = F.col("created_at")
    pid = stable_id(F.col("appointment_id"), F.col("participant_index"), kind="participant")
    participants = (lines.filter(F.col("line_index") == 1).select(
        pid.alias("id"), "appointment_id", "customer_id", "customer_name_snapshot",
        "customer_phone_snapshot", "is_vip_snapshot", "position_no", created,
        created.alias("updated_at")))
    service_lines = lines.select(
        stable_id(F.col("appointment_id"), F.col("participant_index"), F.col("line_index"),
                  kind="line").alias("id"),
        "appointment_id", pid.alias("appointment_participant_id"), "service_id",
        "service_name_snapshot", "category_snapshot", "duration_min_snapshot", "price_snapshot",
        "supply_charge_snapshot", "assigned_staff_id", "assigned_staff_name",
        "is_private_booking", "private_booking_staff_id", "sequence_no", "parallel_group",
        "status", F.lit(None).cast("timestamp").alias("started_at"),
        F.lit(None).cast("timestamp").alias("completed_at"),
        F.lit(None).cast("string").alias("override_reason"),
        F.lit(None).cast("string").alias("override_by_staff_id"),
        F.lit(None).cast("timestamp").alias("overridden_at"), "notes",
        F.lit(False).alias("is_upsell"), created, created.alias("updated_at"))
    return Applied(result, Q.rejects(verdicts), {
        "appointments": t.appointments.unionByName(appointments),
        "appointment_participants": t.appointment_participants.unionByName(participants),
        "appointment_services": t.appointment_services.unionByName(service_lines),
    })


# ---------------------------------------------------------------- calendar

CALENDAR_COLUMNS = (
    "appointment_id", "appointment_date", "start_at", "end_at", "status", "note",
    "reception_note", "technician_note", "customer_booked", "has_private_booking",
    "service_total", "grand_total", "participant_id", "customer_id", "customer_name",
    "customer_phone", "is_vip", "service_line_id", "service_id", "service_name", "duration_min",
    "price", "assigned_staff_id", "assigned_staff_name", "is_private_booking",
    "private_booking_staff_id", "sequence_no", "parallel_group", "service_status",
)


def calendar(t: Tables, lo: dt.date, hi: dt.date) -> DataFrame:
    """Visit, participant and line on one row; visits and participants without children stay."""
    v = t.appointments.filter(R.date_in("appointment_date", lo, hi)).select(
        F.col("id").alias("appointment_id"), "appointment_date", "start_at", "end_at", "status",
        "note", "reception_note", "technician_note", "customer_booked", "has_private_booking",
        "service_total", "grand_total")
    in_range = named_rows(t.appointment_participants, "appointment_id", v, "appointment_id")
    p = in_range.select(
        F.col("appointment_id").alias("p_appointment_id"), F.col("id").alias("participant_id"),
        "customer_id", F.col("customer_name_snapshot").alias("customer_name"),
        F.col("customer_phone_snapshot").alias("customer_phone"),
        F.col("is_vip_snapshot").alias("is_vip"), "position_no")
    lines = named_rows(t.appointment_services, "appointment_participant_id", in_range, "id").select(
        F.col("appointment_participant_id").alias("l_participant_id"),
        F.col("id").alias("service_line_id"), "service_id",
        F.col("service_name_snapshot").alias("service_name"),
        F.col("duration_min_snapshot").alias("duration_min"), F.col("price_snapshot").alias("price"),
        "assigned_staff_id", "assigned_staff_name", "is_private_booking",
        "private_booking_staff_id", "sequence_no", "parallel_group",
        F.col("status").alias("service_status"))
    out = (v.join(p, F.col("appointment_id") == F.col("p_appointment_id"), "left")
           .join(lines, F.col("participant_id") == F.col("l_participant_id"), "left"))
    return out.orderBy(*[F.col(c).asc_nulls_last() for c in (
        "appointment_date", "start_at", "position_no", "sequence_no", "parallel_group",
        "appointment_id", "participant_id", "service_line_id")]).select(*CALENDAR_COLUMNS)


# ---------------------------------------------------------------- totals and readiness

def recalc_totals(t: Tables, lines: DataFrame | None = None,
                  visits: DataFrame | None = None) -> DataFrame:
    """Totals from live lines (non-null status, not CANCELED); flags stale stored values."""
    lines = lines if lines is not None else t.appointment_services
    visits = visits if visits is not None else t.appointments
    live = (lines.filter(R.live_line("status")).groupBy(F.col("appointment_id").alias("l_id"))
            .agg(F.sum("price_snapshot").alias("l_total"),
                 F.max(R.is_true("is_private_booking")).alias("l_private")))
    v = visits.join(live, visits["id"] == F.col("l_id"), "left")
    total = F.coalesce(F.col("l_total"), F.lit(0)).cast("decimal(12,2)")
    grand = (total - F.coalesce(F.col("discount"), F.lit(0))).cast("decimal(12,2)")
    private = F.coalesce(F.col("l_private"), F.lit(False))
    changed = ((total != F.coalesce(F.col("service_total"), F.lit(0)))
               | (grand != F.coalesce(F.col("grand_total"), F.lit(0)))
               | (private != R.is_true("has_private_booking")))
    return v.select(F.col("id").alias("appointment_id"), total.alias("service_total"),
                    grand.alias("grand_total"), private.alias("has_private_booking"),
                    changed.alias("changed"))


def refreshed_visits(t: Tables, lines: DataFrame, touched: DataFrame) -> DataFrame:
    """Visits with totals recomputed for the `touched` ids (column `appointment_id`) only."""
    touched = touched.select(F.col("appointment_id").alias("touched_id")).distinct()
    fresh = recalc_totals(t, lines.join(touched, F.col("appointment_id") == F.col("touched_id"),
                                        "left_semi"),
                          t.appointments.join(touched, F.col("id") == F.col("touched_id"), "left_semi"))
    fresh = fresh.select(F.col("appointment_id").alias("f_id"), F.col("service_total").alias("f_st"),
                         F.col("grand_total").alias("f_gt"), F.col("has_private_booking").alias("f_hp"))
    a = t.appointments
    joined = a.join(fresh, a["id"] == F.col("f_id"), "left")
    hit = F.col("f_id").isNotNull()
    return joined.select(*[
        F.when(hit, F.col("f_st")).otherwise(a["service_total"]).alias(n) if n == "service_total" else
        F.when(hit, F.col("f_gt")).otherwise(a["grand_total"]).alias(n) if n == "grand_total" else
        F.when(hit, F.col("f_hp")).otherwise(a["has_private_booking"]).alias(n)
        if n == "has_private_booking" else a[n] for n in a.columns])


def completion_readiness(t: Tables, keys: DataFrame | None = None, key: str = "target_id") -> DataFrame:
    """Per visit, lines, unfinished lines (null status not counted) and readiness; only visits in `keys` if given."""
    lines, visits = t.appointment_services, t.appointments
    if keys is not None:
        lines, visits = named_rows(lines, "appointment_id", keys, key), named_rows(visits, "id", keys, key)
    unfinished = F.col("status").isNotNull() & ~F.col("status").isin("COMPLETED", "CANCELED")
    per = lines.groupBy(F.col("appointment_id").alias("l_id")).agg(
        F.count(F.lit(1)).alias("n"), R.count_if(unfinished).alias("open"))
    v = visits.select("id").join(per, F.col("id") == F.col("l_id"), "left")
    total = F.coalesce(F.col("n"), F.lit(0))
    incomplete = F.coalesce(F.col("open"), F.lit(0))
    return v.select(F.col("id").alias("appointment_id"), total.alias("total_lines"),
                    incomplete.alias("incomplete_lines"),
                    ((total > 0) & (incomplete == 0)).alias("ready"))


# ---------------------------------------------------------------- line commands

def _line_commands(t: Tables, kind: str, body: dict | None = None) -> DataFrame:
    cmds = Q.commands(t.api_requests, kind)
    cmds = Q.body_fields(cmds, body or {"_": Q.TEXT})
    known = named_rows(t.appointment_services, "id", cmds, "target_id").select(
        F.col("id").alias("k_id"), F.col("appointment_id").alias("k_appointment_id"))
    return cmds.join(known, F.col("target_id") == F.col("k_id"), "left")


def added_line_verdicts(t: Tables, catalog: Catalog, check_visit: bool = True) -> DataFrame:
    """Requests for a further line, with its visit, catalog values and the first rule each breaks.

    Whether the visit is open is left to the caller without `check_visit`.
    """
    cmds = Q.body_fields(Q.commands(t.api_requests, "add_service_line"), _LINE)
    parts = named_rows(t.appointment_participants, "id", cmds, "target_id").select(
        F.col("id").alias("p_id"), F.col("appointment_id").alias("p_appointment_id"))
    visits = named_rows(t.appointments, "id", parts, "p_appointment_id").select(
        F.col("id").alias("v_id"), F.col("status").alias("v_status"))
    cmds = (cmds.join(parts, F.col("target_id") == F.col("p_id"), "left")
            .join(visits, F.col("p_appointment_id") == F.col("v_id"), "left")
            .withColumn("l", F.col("b")).withColumn("l_keys", F.col("b_keys")))
    cmds = catalog(cmds)
    reason = Q.first_failure(
        (R.is_blank(Q.field("serviceId")), "MISSING_SERVICE_ID"),
        (F.col("p_id").isNull(), "PARTICIPANT_NOT_FOUND"),
        (F.lit(check_visit) & ~F.coalesce(F.col("v_status").isin(*R.OPEN_VISIT_STATUSES), F.lit(False)),
         "APPOINTMENT_NOT_OPEN"),
        (F.col("svc_id").isNull(), "UNKNOWN_SERVICE"),
        (Q.field("assignedStaffId").isNotNull() & F.col("st_id").isNull(), "UNKNOWN_STAFF"),
        (_line_number_too_large(), "INVALID_NUMBER"))
    return cmds.withColumn("reason", reason)


def added_line_id() -> Column:
    return stable_id(F.col("request_id"), kind="added-line")


def added_lines(valued: DataFrame) -> DataFrame:
    """Rows of appointment_services for requests with line values."""
    return valued.select(
        added_line_id().alias("id"),
        F.col("p_appointment_id").alias("appointment_id"),
        F.col("target_id").alias("appointment_participant_id"), "service_id",
        "service_name_snapshot", "category_snapshot", "duration_min_snapshot", "price_snapshot",
        "supply_charge_snapshot", "assigned_staff_id", "assigned_staff_name",
        "is_private_booking", "private_booking_staff_id", "sequence_no", "parallel_group",
        "status", F.lit(None).cast("timestamp").alias("started_at"),
        F.lit(None).cast("timestamp").alias("completed_at"),
        F.lit(None).cast("string").alias("override_reason"),
        F.lit(None).cast("string").alias("override_by_staff_id"),
        F.lit(None).cast("timestamp").alias("overridden_at"), "notes",
        F.lit(False).alias("is_upsell"), F.col("requested_at").alias("created_at"),
        F.col("requested_at").alias("updated_at"))


def add_service_lines(t: Tables) -> Applied:
    """Add lines to participants of open visits, then refresh those visits' totals."""
    cmds = added_line_verdicts(t, stored_catalog(t)).withColumn("accepted", F.col("reason").isNull())
    valued = line_values(cmds)
    ok = F.col("accepted")
    result = valued.select(
        "request_id", "accepted", "reason", F.col("target_id").alias("participant_id"),
        F.col("p_appointment_id").alias("appointment_id"), F.col("l.serviceId").alias("service_id"),
        F.when(ok, F.col("price_snapshot")).alias("price_snapshot"),
        F.when(ok, F.col("duration_min_snapshot")).alias("duration_min_snapshot"),
        F.when(ok, F.col("status")).alias("status"))
    new_lines = added_lines(valued.filter(ok))
    lines = t.appointment_services.unionByName(new_lines)
    visits_new = refreshed_visits(t, lines, new_lines)
    return Applied(result, Q.rejects(cmds), {"appointment_services": lines,
                                             "appointments": visits_new})


def _money_or_zero(c: Column) -> Column:
    return R.to_money(F.coalesce(c, F.lit(0)))


def _apply_line_fields(t: Tables, folded: DataFrame, fields: dict) -> DataFrame:
    s = t.appointment_services
    joined = s.join(folded, s["id"] == folded["target_id"], "left")
    return joined.select(*[
        merged(n, s[n]).alias(n) if n in fields else
        (F.coalesce(F.col("last_at"), s["updated_at"]).alias(n) if n == "updated_at" else s[n])
        for n in s.columns], "commands")


def _bad_amount(name: str) -> Column:
    """A given amount below zero or too large."""
    given = Q.field(name)
    return F.coalesce(given < 0, F.lit(False)) | R.overflows((given, R.to_money(given)))


def line_patch_failure() -> Column:
    """The first rule that an edit of a known line (`k_id`) breaks."""
    dur = Q.field("durationMin")
    return Q.first_failure(
        (F.col("k_id").isNull(), "NOT_FOUND"),
        (Q.has("durationMin") & (R.to_whole(dur).isNull() | (dur <= 0)), "INVALID_DURATION"),
        (_bad_amount("price") | _bad_amount("supplyCharge"), "INVALID_AMOUNT"),
        (Q.has("status") & Q.raw("status").isNull(), "INVALID_STATUS"),
        (R.overflows(*[(Q.field(n), R.to_whole(Q.field(n))) for n in ("sequenceNo", "parallelGroup")]), "INVALID_NUMBER"))


def line_patch_fields() -> dict[str, tuple[Column, Column]]:
    """Per line column, the value an edit gives it and whether it sets it."""
    return {
        "assigned_staff_id": (R.blank_to_null(Q.field("assignedStaffId")), Q.has("assignedStaffId")),
        "assigned_staff_name": (R.blank_to_null(Q.field("assignedStaffName")),
                                Q.has("assignedStaffName")),
        "private_booking_staff_id": (R.blank_to_null(Q.field("privateBookingStaffId")),
                                     Q.has("privateBookingStaffId")),
        "notes": (R.blank_to_null(Q.field("notes")), Q.has("notes")),
        "is_private_booking": (R.is_true(Q.field("isPrivateBooking")), Q.has("isPrivateBooking")),
        "sequence_no": (R.to_whole(Q.field("sequenceNo")), Q.has("sequenceNo")),
        "parallel_group": (R.to_whole(Q.field("parallelGroup")), Q.has("parallelGroup")),
        "duration_min_snapshot": (R.to_whole(Q.field("durationMin")), Q.has("durationMin")),
        "price_snapshot": (_money_or_zero(Q.field("price")), Q.has("price")),
        "supply_charge_snapshot": (_money_or_zero(Q.field("supplyCharge")), Q.has("supplyCharge")),
        "status": (R.js_trim(Q.field("status")), Q.has("status")),
    }


def patch_service_lines(t: Tables) -> Applied:
    """Apply line edits in order (absent keeps), then refresh the touched visits' totals."""
    cmds = _line_commands(t, "patch_service_line", _LINE)
    cmds = cmds.withColumn("reason", line_patch_failure())
    ok = cmds.filter(F.col("reason").isNull())
    fields = line_patch_fields()
    folded = fold_fields(ok, "target_id", Q.order_key(), fields)
    new = _apply_line_fields(t, folded, fields)
    result = new.filter(F.col("commands").isNotNull()).select(
        F.col("id").alias("line_id"), "appointment_id", "assigned_staff_id", "assigned_staff_name",
                           "is_private_booking", "private_booking_staff_id", "sequence_no",
                           "parallel_group", "notes", "duration_min_snapshot", "price_snapshot",
                           "supply_charge_snapshot", "status",
                           F.col("commands").alias("patches_applied"))
    lines = new.drop("commands")
    touched = ok.select(F.col("k_appointment_id").alias("appointment_id"))
    return Applied(result, Q.rejects(cmds), {"appointment_services": lines,
                                             "appointments": refreshed_visits(t, lines, touched)})


def cancel_service_lines(t: Tables) -> Applied:
    """Cancel lines from any state, then refresh their visits' totals."""
    cmds = _line_commands(t, "cancel_service_line")
    cmds = cmds.withColumn("reason", Q.first_failure((F.col("k_id").isNull(), "NOT_FOUND")))
    ok = cmds.filter(F.col("reason").isNull())
    canceled = ok.groupBy(F.col("target_id").alias("c_id")).agg(F.max("requested_at").alias("c_at"))
    s = t.appointment_services
    joined = s.join(canceled, s["id"] == F.col("c_id"), "left")
    hit = F.col("c_id").isNotNull()
    lines = joined.select(*[
        F.when(hit, F.lit("CANCELED")).otherwise(s["status"]).alias(n) if n == "status" else
        (F.when(hit, F.col("c_at")).otherwise(s["updated_at"]).alias(n) if n == "updated_at" else s[n])
        for n in s.columns])
    per_visit = (ok.groupBy(F.col("k_appointment_id").alias("appointment_id"))
                 .agg(F.countDistinct("target_id").alias("canceled_lines")))
    fresh = recalc_totals(t, lines.join(per_visit.select(F.col("appointment_id").alias("pv")),
                                        F.col("appointment_id") == F.col("pv"), "left_semi"),
                          t.appointments.join(per_visit.select(F.col("appointment_id").alias("pv")),
                                              F.col("id") == F.col("pv"), "left_semi"))
    result = per_visit.join(fresh, "appointment_id", "inner").select(
        "appointment_id", "canceled_lines", "service_total", "grand_total", "has_private_booking")
    return Applied(result, Q.rejects(cmds), {
        "appointment_services": lines,
        "appointments": refreshed_visits(t, lines, per_visit)})


def complete_service_lines(t: Tables) -> Applied:
    """Mark lines COMPLETED from any state; the last request stamps completed_at."""
    cmds = _line_commands(t, "complete_service_line")
    cmds = cmds.withColumn("reason", Q.first_failure((F.col("k_id").isNull(), "NOT_FOUND")))
    ok = cmds.filter(F.col("reason").isNull())
    done = ok.groupBy(F.col("target_id").alias("c_id"), F.col("k_appointment_id").alias("c_visit")).agg(
        F.max_by("requested_at", Q.order_key()).alias("c_at"), F.count(F.lit(1)).alias("requests"))
    s = t.appointment_services
    joined = s.join(done, s["id"] == F.col("c_id"), "left")
    hit = F.col("c_id").isNotNull()
    lines = joined.select(*[
        F.when(hit, F.lit("COMPLETED")).otherwise(s["status"]).alias(n) if n == "status" else
        F.when(hit, F.col("c_at")).otherwise(s[n]).alias(n) if n in ("completed_at", "updated_at")
        else s[n] for n in s.columns])
    result = done.select(F.col("c_id").alias("line_id"), F.col("c_visit").alias("appointment_id"),
                         F.lit("COMPLETED").alias("status"), F.col("c_at").alias("completed_at"),
                         "requests")
    return Applied(result, Q.rejects(cmds), {"appointment_services": lines})


def reassign_service_lines(t: Tables) -> Applied:
    """Reassign lines; only the last accepted reassignment of a line survives."""
    cmds = _line_commands(t, "reassign_service_line", _REASSIGNMENT)
    staff = t.staff.select(F.col("id").alias("st_id"))
    cmds = cmds.join(staff, R.js_trim(Q.field("assignedStaffId")) == F.col("st_id"), "left")
    reason = Q.first_failure(
        (R.is_blank(Q.field("assignedStaffId")), "MISSING_STAFF_ID"),
        (R.is_blank(Q.field("assignedStaffName")), "MISSING_STAFF_NAME"),
        (F.col("k_id").isNull(), "NOT_FOUND"),
        (F.col("st_id").isNull(), "UNKNOWN_STAFF"))
    cmds = cmds.withColumn("reason", reason)
    ok = cmds.filter(F.col("reason").isNull())
    last = ok.groupBy(F.col("target_id").alias("line_id")).agg(
        F.max_by(F.struct(
            R.js_trim(Q.field("assignedStaffId")).alias("assigned_staff_id"),
            R.js_trim(Q.field("assignedStaffName")).alias("assigned_staff_name"),
            R.blank_to_null(Q.field("overrideReason")).alias("override_reason"),
            R.blank_to_null(Q.field("overrideByStaffId")).alias("override_by_staff_id"),
            F.col("requested_at").alias("overridden_at")), Q.order_key()).alias("v"),
        F.count(F.lit(1)).alias("reassignments"))
    result = last.select("line_id", "v.assigned_staff_id", "v.assigned_staff_name",
                         "v.override_reason", "v.override_by_staff_id", "v.overridden_at",
                         "reassignments")
    s = t.appointment_services
    joined = s.join(last, s["id"] == F.col("line_id"), "left")
    hit = F.col("line_id").isNotNull()
    cols = ("assigned_staff_id", "assigned_staff_name", "override_reason", "override_by_staff_id",
            "overridden_at")
    lines = joined.select(*[
        F.when(hit, F.col(f"v.{n}")).otherwise(s[n]).alias(n) if n in cols else
        (F.when(hit, F.col("v.overridden_at")).otherwise(s[n]).alias(n) if n == "updated_at" else s[n])
        for n in s.columns])
    return Applied(result, Q.rejects(cmds), {"appointment_services": lines})


# ---------------------------------------------------------------- lifecycle

LIFECYCLE_KINDS = ("check_in", "start_service", "complete_appointment")


def lifecycle_verdicts(t: Tables, cmds: DataFrame, ready: DataFrame | None = None) -> DataFrame:
    """Lifecycle commands with their rejection reason; readiness uses lines as exported.

    A stream gives the readiness of all visits, as it cannot prune a stored table.
    """
    # Every known visit that a command names has a row here.
    ready = (completion_readiness(t, cmds) if ready is None else ready).select(F.col("appointment_id").alias("v_id"), "ready")
    cmds = cmds.join(ready, F.col("target_id") == F.col("v_id"), "left")
    return cmds.withColumn("reason", Q.first_failure(
        (F.col("v_id").isNull(), "NOT_FOUND"),
        ((F.col("kind") == "complete_appointment") & ~F.coalesce(F.col("ready"), F.lit(False)),
         "NOT_READY")))


def lifecycle_state(accepted: DataFrame) -> DataFrame:
    """Per visit, from accepted events: last status, last check-in, first start, first end."""
    status = F.when(F.col("kind") == "check_in", F.lit("CHECKED_IN")).when(
        F.col("kind") == "start_service", F.lit("SERVING")).otherwise(F.lit("COMPLETED"))
    return accepted.groupBy(F.col("target_id").alias("appointment_id")).agg(
        F.max_by(status, Q.order_key()).alias("e_status"),
        F.max_by(F.when(F.col("kind") == "check_in", F.col("requested_at")),
                 F.when(F.col("kind") == "check_in", Q.order_key())).alias("e_checked_in"),
        F.min_by(F.col("requested_at"), F.when(F.col("kind") == "start_service", Q.order_key()))
        .alias("e_start"),
        F.min_by(F.col("requested_at"), F.when(F.col("kind") == "complete_appointment",
                                               Q.order_key())).alias("e_end"),
        F.max("requested_at").alias("last_event_at"),
        F.count(F.lit(1)).alias("events_applied"))


def lifecycle_values() -> dict[str, Column]:
    """What a visit's columns become, on a visit joined with its `lifecycle_state`."""
    return {"status": F.col("e_status"),
            "checked_in_at": F.coalesce(F.col("e_checked_in"), F.col("checked_in_at")),
            "actual_start_at": F.coalesce(F.col("actual_start_at"), F.col("e_start")),
            "actual_end_at": F.coalesce(F.col("actual_end_at"), F.col("e_end"))}


def apply_lifecycle_events(t: Tables) -> Applied:
    """Check-in (last wins), start and complete (first wins, exported values kept)."""
    cmds = lifecycle_verdicts(t, Q.commands(t.api_requests, LIFECYCLE_KINDS))
    state = lifecycle_state(cmds.filter(F.col("reason").isNull()))
    result = lifecycle_result(t, state)
    a = t.appointments
    upd = result.select(F.col("appointment_id").alias("u_id"), F.col("status").alias("u_status"),
                        F.col("checked_in_at").alias("u_ci"), F.col("actual_start_at").alias("u_as"),
                        F.col("actual_end_at").alias("u_ae"))
    joined = a.join(upd, a["id"] == F.col("u_id"), "left")
    hit = F.col("u_id").isNotNull()
    swap = {"status": "u_status", "checked_in_at": "u_ci", "actual_start_at": "u_as",
            "actual_end_at": "u_ae"}
    visits = joined.select(*[F.when(hit, F.col(swap[n])).otherwise(a[n]).alias(n) if n in swap
                             else a[n] for n in a.columns])
    return Applied(result, Q.rejects(cmds), {"appointments": visits})


def lifecycle_result(t: Tables, state: DataFrame) -> DataFrame:
    """Resulting status and timestamps of visits with accepted events."""
    a = t.appointments.select(F.col("id").alias("a_id"), "checked_in_at", "actual_start_at",
                              "actual_end_at")
    j = state.join(a, F.col("appointment_id") == F.col("a_id"), "inner")
    return j.select("appointment_id", *[value.alias(name) for name, value in lifecycle_values().items()], "events_applied")


# ---------------------------------------------------------------- documents

def _before(a: Column, b: Column) -> Column:
    """-1, 1 or 0 comparing two values, nulls last."""
    return (F.when(a.isNull() & b.isNull(), 0).when(a.isNull(), 1).when(b.isNull(), -1)
            .when(a < b, -1).when(a > b, 1).otherwise(0))


def _sorted_lines(arr: Column) -> Column:
    """Lines by sequence and parallel group (missing ones last), then creation time and id."""
    def cmp(x: Column, y: Column) -> Column:
        order = F.lit(0)
        for name in ("id", "created_at", "parallel_group", "sequence_no"):
            step = _before(x[name], y[name])
            order = F.when(step != 0, step).otherwise(order)
        return order
    return F.array_sort(arr, cmp)


def _sorted_participants(arr: Column) -> Column:
    """Participants by position (missing positions last), then creation time and id."""
    def cmp(x: Column, y: Column) -> Column:
        by_pos = _before(x["position_no"], y["position_no"])
        by_created = _before(x["created_at"], y["created_at"])
        return (F.when(by_pos != 0, by_pos).when(by_created != 0, by_created)
                .otherwise(_before(x["id"], y["id"])))
    return F.array_sort(arr, cmp)



def appointment_documents(t: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Each visit as one nested document.

    Participants are ordered by (position, created); each carries its lines
    ordered by (sequence, parallel group, created). Canceled lines stay;
    lines without a participant are left out; a visit without participants
    has an empty list. A document is as large as one visit, never larger.
    """
    visits = t.appointments
    if keys is not None:
        visits = visits.join(keys.select(F.col("appointment_id").alias("k_id")),
                             F.col("id") == F.col("k_id"), "left_semi")
    lines = t.appointment_services.filter(F.col("appointment_participant_id").isNotNull())
    per_participant = lines.groupBy(F.col("appointment_participant_id").alias("lp_id")).agg(
        _sorted_lines(F.collect_list(F.struct(
            F.col("sequence_no"), F.col("parallel_group"), F.col("created_at"), F.col("id"),
            F.col("service_id"), F.col("service_name_snapshot"), F.col("category_snapshot"),
            F.col("duration_min_snapshot"), F.col("price_snapshot"), F.col("supply_charge_snapshot"),
            F.col("assigned_staff_id"), F.col("assigned_staff_name"), F.col("is_private_booking"),
            F.col("status")))).alias("services"))
    parts = (t.appointment_participants
             .join(per_participant, F.col("id") == F.col("lp_id"), "left")
             .groupBy(F.col("appointment_id").alias("pa_id")).agg(
                 _sorted_participants(F.collect_list(F.struct(
                     F.col("position_no"), F.col("created_at"), F.col("id"), F.col("customer_id"),
                     F.col("customer_name_snapshot"), F.col("customer_phone_snapshot"),
                     F.col("is_vip_snapshot"),
                     F.coalesce(F.col("services"), F.array()).alias("services")))).alias("participants")))
    docs = visits.join(parts, F.col("id") == F.col("pa_id"), "left")
    return docs.select(
        F.col("id").alias("appointment_id"), "appointment_date", "start_at", "end_at", "status",
        "payment_status", "service_total", "grand_total", "discount", "has_private_booking",
        F.coalesce(F.col("participants"), F.array()).alias("participants"))
