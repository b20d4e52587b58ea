"""Table maintenance: schema conformance, constraint audits, cascade purges and writes.

The database behind the exports enforced keys, references and checks at write
time. On immutable files the same rules become jobs: an audit lists the rows
that break them, a purge follows the declared delete actions, and a writer
replaces single months of a table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlor.functions.patching import Applied, named_rows
from parlor.functions.steps import written
from parlor.sources import schemas
from parlor.sources.tables import Tables

# Declared defaults of columns that later schema versions added.
DEFAULTS = {
    "appointments": {"discount": 0, "customer_booked": False, "has_private_booking": False,
                     "source": "MANUAL", "payment_status": "UNPAID", "status": "BOOKED",
                     "service_total": 0, "tax_total": 0, "tip_total": 0, "grand_total": 0,
                     "discount_total": 0, "is_active": True},
    "appointment_services": {"duration_min_snapshot": 30, "price_snapshot": 0,
                             "supply_charge_snapshot": 0, "is_private_booking": False,
                             "sequence_no": 1, "parallel_group": 1, "status": "SCHEDULED",
                             "is_upsell": False},
    "payments": {"amount": 0, "tip_amount": 0, "tax_amount": 0, "status": "PAID"},
}

# Declared references: (table, column) -> referenced table.
FOREIGN_KEYS = (
    ("appointment_services", "appointment_id", "appointments"),
    ("appointment_services", "appointment_participant_id", "appointment_participants"),
    ("appointment_services", "service_id", "services"),
    ("appointment_services", "assigned_staff_id", "staff"),
    ("appointment_participants", "appointment_id", "appointments"),
    ("appointment_participants", "customer_id", "customers"),
    ("payments", "appointment_id", "appointments"),
    ("payments", "gift_card_id", "gift_cards"),
    ("gift_card_transactions", "gift_card_id", "gift_cards"),
    ("gift_card_transactions", "appointment_id", "appointments"),
    ("service_commissions", "appointment_id", "appointments"),
    ("service_commissions", "appointment_service_id", "appointment_services"),
    ("service_commissions", "staff_id", "staff"),
    ("service_commissions", "payroll_period_id", "payroll_periods"),
    ("appointments", "created_by_staff_id", "staff"),
    ("customers", "preferred_staff_id", "staff"),
    ("gift_cards", "customer_id", "customers"),
)

UNIQUE = (("staff", "phone_digits"), ("gift_cards", "code"),
          ("service_commissions", "appointment_service_id"))


# ---------------------------------------------------------------- schema versions

def conform_schema(df: DataFrame, table: str) -> DataFrame:
    """Lift an export of any schema version to the current schema.

    Missing columns get their declared default (null when none is declared);
    present columns keep their values, nulls included.
    """
    target = schemas.EXPORTED[table]
    present = set(df.columns)
    defaults = DEFAULTS.get(table, {})
    cols = []
    for f in target.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            value = defaults.get(f.name)
            cols.append(F.lit(value).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def conform_legacy_appointments(legacy: DataFrame) -> DataFrame:
    """Visits exported before the second schema version, in the current schema."""
    c = conform_schema(legacy, "appointments")
    return c.select("id", "status", F.col("discount_total").cast("decimal(18,2)").alias("discount_total"),
                    "discount", "customer_booked", "has_private_booking", "note", "technician_note",
                    "booking_code", "discount_note", "checked_in_at", "actual_start_at", "actual_end_at")


# ---------------------------------------------------------------- writes

def write_months(df: DataFrame, path: str) -> None:
    """Write rows with a `month` to one folder a month below `path`, replacing the months that `df` has.

    The files of other months stay as they are. A large month is spread over
    several tasks and a small one gets few files.
    """
    (df.hint("rebalance", F.col("month")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(path))


# ---------------------------------------------------------------- constraint audit

def _row_id(table: str) -> Column:
    return (F.col("request_id").cast("string") if table == "api_requests" else F.col("id"))


def orphan_references(t: Tables) -> DataFrame:
    """FOREIGN_KEY rows: non-null references to keys that no referenced row has.

    Every reference value and every key go into one aggregate per
    (referenced table, value) that only asks whether a key exists, so a very
    common value (a popular service) costs no more than a rare one. The
    referencing rows are then matched to the few missing values.
    """
    refs = []
    for table in sorted({tb for tb, _, _ in FOREIGN_KEYS}):
        cols = [(c, ref) for tb, c, ref in FOREIGN_KEYS if tb == table]
        stacked = t[table].select(F.col("id").alias("row_id"), F.explode(F.array(*[
            F.struct(F.lit(ref).alias("ref_table"), F.lit(c).alias("col"), F.col(c).alias("value"))
            for c, ref in cols])).alias("r"))
        refs.append(stacked.select(F.lit(table).alias("table_name"), "row_id", "r.ref_table", "r.col",
                                   "r.value").filter(F.col("value").isNotNull()))
    refs = reduce(DataFrame.unionByName, refs)
    keys = reduce(DataFrame.unionByName, [
        t[ref].select(F.lit(ref).alias("ref_table"), F.col("id").alias("value"))
        for ref in sorted({ref for _, _, ref in FOREIGN_KEYS})])
    seen = (refs.select("ref_table", "value", F.lit(False).alias("is_key"))
            .unionByName(keys.select("ref_table", "value", F.lit(True).alias("is_key"))))
    missing = (seen.groupBy("ref_table", "value").agg(F.max("is_key").alias("found"))
               .filter(~F.col("found")).select("ref_table", "value"))
    return (refs.join(missing, ["ref_table", "value"], "left_semi")
            .select("table_name", F.concat(F.lit("FOREIGN_KEY:"), F.col("col")).alias("rule"), "row_id"))


def audit_constraints(t: Tables) -> DataFrame:
    """Rows that break declared key, not-null, unique, reference and check rules."""
    parts: list[DataFrame] = []
    for table in schemas.EXPORTED:
        df = t[table]
        if table != "api_requests":
            parts.append(df.groupBy("id").count().filter("count > 1").select(
                F.lit(table).alias("table_name"), F.lit("PRIMARY_KEY").alias("rule"),
                F.col("id").alias("row_id")))
        filled = schemas.NOT_NULL[table]
        nulls = df.select(_row_id(table).alias("row_id"), F.explode(F.array(*[
            F.when(F.col(c).isNull(), F.lit(f"NOT_NULL:{c}")) for c in filled])).alias("rule"))
        parts.append(nulls.filter(F.col("rule").isNotNull()).select(
            F.lit(table).alias("table_name"), "rule", "row_id"))
    for table, column in UNIQUE:
        df = t[table].filter(F.col(column).isNotNull())
        shared = df.groupBy(column).count().filter("count > 1").select(column)
        parts.append(df.join(shared, column, "left_semi").select(
            F.lit(table).alias("table_name"), F.lit(f"UNIQUE:{column}").alias("rule"),
            F.col("id").alias("row_id")))
    parts.append(orphan_references(t))
    parts.append(t.payroll_periods.filter(F.col("end_date") < F.col("start_date")).select(
        F.lit("payroll_periods").alias("table_name"), F.lit("CHECK:end_date").alias("rule"),
        F.col("id").alias("row_id")))
    return reduce(DataFrame.unionByName, parts).distinct()


# ---------------------------------------------------------------- cascade purge

def cascade_delete_appointments(t: Tables, keys: DataFrame) -> dict[str, DataFrame]:
    """Purge visits by the declared delete actions.

    Children (participants, lines, commissions of the visit or of its lines)
    cascade; payments and ledger rows declare no action, so a visit they
    reference is blocked and nothing of it is deleted.
    """
    keys = keys.select(F.col("appointment_id").alias("k_id")).distinct()
    blockers = (t.payments.select(F.col("appointment_id").alias("b_id"))
                .unionByName(t.gift_card_transactions.select(F.col("appointment_id").alias("b_id")))
                .filter(F.col("b_id").isNotNull()))
    blocked = keys.join(blockers, F.col("k_id") == F.col("b_id"), "left_semi")
    doomed = keys.join(blockers, F.col("k_id") == F.col("b_id"), "left_anti")
    parts = t.appointment_participants.join(doomed, F.col("appointment_id") == F.col("k_id"), "left_semi")
    lines = t.appointment_services.join(doomed, F.col("appointment_id") == F.col("k_id"), "left_semi")
    by_visit = t.service_commissions.join(doomed, F.col("appointment_id") == F.col("k_id"), "left_semi")
    by_line = t.service_commissions.join(lines.select(F.col("id").alias("l_id")),
                                         F.col("appointment_service_id") == F.col("l_id"), "left_semi")
    commissions = by_visit.unionByName(by_line).dropDuplicates(["id"])

    def counted(df: DataFrame, key: str, name: str) -> DataFrame:
        return df.groupBy(F.col(key).alias("c_id")).agg(F.count(F.lit(1)).alias(name))

    line_visit = lines.select(F.col("id").alias("lid"), F.col("appointment_id").alias("lvisit"))
    commissions_visit = (commissions.join(line_visit, F.col("appointment_service_id") == F.col("lid"), "left")
                         .withColumn("visit", F.coalesce(F.col("lvisit"), F.col("appointment_id"))))
    report = (doomed.withColumn("outcome", F.lit("DELETED"))
              .unionByName(blocked.withColumn("outcome", F.lit("BLOCKED")))
              .join(counted(parts, "appointment_id", "deleted_participants"), F.col("k_id") == F.col("c_id"), "left")
              .drop("c_id")
              .join(counted(lines, "appointment_id", "deleted_lines"), F.col("k_id") == F.col("c_id"), "left")
              .drop("c_id")
              .join(counted(commissions_visit, "visit", "deleted_commissions"),
                    F.col("k_id") == F.col("c_id"), "left").drop("c_id"))
    report = report.select(F.col("k_id").alias("appointment_id"), "outcome",
                           *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                             for c in ("deleted_participants", "deleted_lines", "deleted_commissions")])
    return {
        "report": report,
        "appointments": t.appointments.join(doomed, F.col("id") == F.col("k_id"), "left_anti"),
        "appointment_participants": t.appointment_participants.join(
            doomed, F.col("appointment_id") == F.col("k_id"), "left_anti"),
        "appointment_services": t.appointment_services.join(
            doomed, F.col("appointment_id") == F.col("k_id"), "left_anti"),
        "service_commissions": t.service_commissions.join(
            commissions.select(F.col("id").alias("d_id")), F.col("id") == F.col("d_id"), "left_anti"),
    }


@dataclass(frozen=True)
class Purge:
    """Which rows of a table refer to a purged key: `blockers` keep it, `dependents` go with it, as (table, column)."""

    blockers: tuple[tuple[str, str], ...] = ()
    dependents: tuple[tuple[str, str], ...] = ()


# Declared delete actions of references to the entities that can be purged.
PURGES = {
    "customer": Purge(blockers=(("appointments", "customer_id"), ("appointment_participants", "customer_id"),
                                ("payments", "customer_id"), ("gift_cards", "customer_id"))),
    "service": Purge(blockers=(("appointment_services", "service_id"), ("service_commissions", "service_id")),
                     dependents=(("service_supply_usage", "service_id"),)),
    "supply": Purge(dependents=(("service_supply_usage", "supply_id"),)),
    "gift_card": Purge(blockers=(("payments", "gift_card_id"),), dependents=(("gift_card_transactions", "gift_card_id"),)),
    "payroll_period": Purge(),
}
PURGED_TABLES = {"customer": "customers", "service": "services", "supply": "supplies", "gift_card": "gift_cards",
                 "payroll_period": "payroll_periods"}


def purge_records(t: Tables, keys: dict[str, DataFrame]) -> Applied:
    """Delete the rows whose ids `keys` lists per entity, with their dependents, unless other rows refer to them.

    All references are judged on the tables as given, before anything is
    deleted. The report has one row per key; a dependent row with two deleted
    parents counts for both.
    """
    def values(references: tuple[tuple[str, str], ...], wanted: DataFrame) -> list[DataFrame]:
        return [named_rows(t[table], column, wanted, "entity_id").select(F.col(column).alias("r_id"))
                for table, column in references]

    reports, tables = [], {}
    for entity, purge in PURGES.items():
        wanted = keys[entity].select(F.col("id").alias("entity_id")).where("entity_id is not null").distinct()
        found = wanted.withColumn("outcome", F.lit("DELETED")).withColumn("deleted_children", F.lit(0).cast("long"))
        for used in values(purge.blockers, wanted):
            found = found.join(used.distinct(), F.col("entity_id") == F.col("r_id"), "left").withColumn(
                "outcome", F.when(F.col("r_id").isNotNull(), "BLOCKED").otherwise(F.col("outcome"))).drop("r_id")
        for children in values(purge.dependents, wanted):
            found = found.join(children.groupBy("r_id").count(), F.col("entity_id") == F.col("r_id"), "left").withColumn(
                "deleted_children", F.when(F.col("outcome") == "DELETED", F.col("deleted_children") + F.coalesce(
                    "count", F.lit(0))).otherwise(0).cast("long")).drop("r_id", "count")
        found = written(found, f"purged-{entity}")
        gone = found.where("outcome = 'DELETED'").select(F.col("entity_id").alias("gone_id"))
        for table, column in ((PURGED_TABLES[entity], "id"), *purge.dependents):
            left = tables.get(table, t[table])
            tables[table] = left.join(gone, left[column] == F.col("gone_id"), "left_anti")
        reports.append(found.select(F.lit(entity).alias("entity"), "entity_id", "outcome", "deleted_children"))
    return Applied(reduce(DataFrame.unionByName, reports), None, tables)


def closed_records(t: Tables, periods_before: dt.date) -> dict[str, DataFrame]:
    """Keys to purge: archived customers, services and supplies, closed cards and paid periods that ended before a day."""
    return {"customer": t.customers.where(~F.col("is_active")), "service": t.services.where(~F.col("is_active")),
            "supply": t.supplies.where(~F.col("is_active")), "gift_card": t.gift_cards.where("status != 'ACTIVE'"),
            "payroll_period": t.payroll_periods.where((F.col("status") == "PAID") & (F.col("end_date") < F.lit(periods_before)))}


def purge_canceled_before(t: Tables, before: dt.date) -> dict[str, DataFrame]:
    """Purge visits whose status is exactly CANCELED and whose date is before `before`."""
    keys = (t.appointments.filter((F.col("status") == "CANCELED") & (F.col("appointment_date") < F.lit(before)))
            .select(F.col("id").alias("appointment_id")))
    return cascade_delete_appointments(t, keys)
