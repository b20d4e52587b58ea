"""The catalog and the staff as they were when a request came.

Exported rows hold from the beginning; services change with the accepted create
and edit requests of the log, and staff members exist from their request on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlor.functions.asof import carry
from parlor.functions.patching import Applied
from parlor.functions.steps import written
from parlor.operators import bookings as B
from parlor.operators import master as M
from parlor.sources import requests as Q
from parlor.sources.tables import Tables


def service_changes(t: Tables) -> DataFrame:
    """(service, requested_at, request_id, svc_*): what the export and each accepted request set, each value in a struct."""
    def whole(rows: DataFrame, at: Column, request: Column) -> DataFrame:
        return rows.select(F.col("id").alias("service"), at.alias("requested_at"), request.alias("request_id"),
                           *[F.struct(F.col(source).alias("v")).alias(name) for name, source in B.SERVICE_VALUES.items()])

    created = M.ingest_services(t).result.where("accepted").select("request_id", F.col("service_id").alias("id"),
                                                                   "name", "category", "duration_min", "price", "supply_charge")
    created = created.join(t.api_requests.select("request_id", "requested_at").distinct(), "request_id")
    known = t.services.select("id")
    # An id is taken by its first request.
    created = created.join(known, "id", "left_anti").groupBy("id").agg(
        F.min_by(F.struct(*created.columns), Q.order_key()).alias("c")).select("c.*")
    exported = whole(t.services, F.lit(None).cast("timestamp"), F.lit(None).cast("long"))
    edits = M.service_edits(t.replace(services=t.services.unionByName(created.select("id"), allowMissingColumns=True)))
    edits = edits.where("reason is null").join(
        created.select(F.col("id").alias("n_id"), Q.order_key().alias("born")), F.col("target_id") == F.col("n_id"), "left")
    fields = M.service_edit_fields()
    edits = edits.where(F.col("born").isNull() | (F.col("born") < Q.order_key())).select(
        F.col("target_id").alias("service"), "requested_at", "request_id",
        *[F.when(fields[source][1], F.struct(fields[source][0].alias("v"))).alias(name)
          for name, source in B.SERVICE_VALUES.items() if source != "id"])
    return exported.unionByName(whole(created, F.col("requested_at"), F.col("request_id"))).unionByName(
        edits, allowMissingColumns=True)


def staff_since(t: Tables) -> DataFrame:
    """(st_id, st_rate, st_since): every staff member, with the request that created them or null."""
    added = M.ingest_staff(t).result.where("accepted").join(
        t.api_requests.select("request_id", "requested_at").distinct(), "request_id")
    return t.staff.select(F.col("id").alias("st_id"), F.col("commission_rate").alias("st_rate")).unionByName(
        added.select(F.col("staff_id").alias("st_id"), F.col("commission_rate").alias("st_rate"),
                     Q.order_key().alias("st_since")), allowMissingColumns=True)


def catalog_at_request(t: Tables, staff: DataFrame | None = None) -> B.Catalog:
    """Like `bookings.stored_catalog`, but with the services and staff in force when each line was requested.

    `staff` stands in for `staff_since`.
    """
    changes = written(service_changes(t), "service-changes")
    staff = written(staff_since(t), "staff") if staff is None else staff
    names = list(B.SERVICE_VALUES)

    def add(lines: DataFrame) -> DataFrame:
        asked = lines.withColumn("service", F.col("l.serviceId")).withColumn("asks", F.lit(True))
        found = carry(asked.unionByName(changes, allowMissingColumns=True), "service", names).where("asks")
        found = found.select(*lines.columns, *[F.col(f"{name}.v").alias(name) for name in names])
        known = F.col("st_since").isNull() | (F.col("st_since") < Q.order_key())
        return (found.join(staff, (F.col("l.assignedStaffId") == F.col("st_id")) & known, "left"))

    return add


def price_overrides(t: Tables) -> DataFrame:
    """Accepted new lines whose own price differs from the catalog price at that moment, with who asked for them."""
    stored, at_request = B.stored_catalog(t), catalog_at_request(t)
    bookings = B.booking_verdicts(t).where("reason is null")
    booked = B.booking_line_elements(B.booking_participants(bookings)).select(
        "request_id", "requested_at", "participant_index", "line_index", "l")
    added = B.added_line_verdicts(t, stored).where("reason is null").select(
        "request_id", "requested_at", F.lit(1).alias("participant_index"), F.lit(1).alias("line_index"), "l")
    actors = Q.commands(t.api_requests, ["create_booking", "add_service_line"]).select(
        "request_id", F.col("actor_staff_id").alias("booked_by"))
    lines = at_request(booked.unionByName(added)).withColumn("booked_price", F.round("l.price", 2).try_cast("decimal(12,2)"))
    return lines.where("booked_price != svc_price").join(actors, "request_id").select(
        "request_id", F.col("participant_index").cast("int").alias("participant_index"),
        F.col("line_index").cast("int").alias("line_index"), F.col("l.serviceId").alias("service_id"), "booked_by",
        "requested_at", "booked_price", F.col("svc_price").alias("catalog_price"),
        (F.col("booked_price") - F.col("svc_price")).cast("decimal(12,2)").alias("difference"))


def current_services(t: Tables) -> Applied:
    """The catalog after all create and edit requests; an edit before its service exists is rejected."""
    created = M.ingest_services(t)
    services = created.tables["services"]
    edits = M.service_edits(t.replace(services=services)).select("request_id", "target_id", "requested_at")
    early = edits.join(services.select("id", "created_at"), (F.col("target_id") == F.col("id")) & (
        F.col("created_at") > F.col("requested_at"))).join(t.services.select("id"), "id", "left_anti").select("request_id")
    edited = M.patch_services(t.replace(services=services, api_requests=t.api_requests.join(early, "request_id", "left_anti")))
    rejects = created.rejects.unionByName(edited.rejects).unionByName(early.withColumn("reason", F.lit("NOT_FOUND")))
    return Applied(edited.result, rejects, edited.tables)
