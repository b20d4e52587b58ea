"""Customer, staff and catalog data: cleaning, ingest, edits, archiving, lists and search.

Command jobs read the request log. Checks that compare a request with other
rows use the tables as exported plus earlier accepted requests of the same
kind; "the first claimant wins" for phone numbers is a grouped minimum over
the request order, not a loop.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlor.functions import rules as R
from parlor.functions.patching import Applied, fold_fields, merged
from parlor.functions.steps import written
from parlor.sources import requests as Q
from parlor.sources.tables import Tables

DEFAULT_STAFF_COLOR = "#8B5CF6"
DEFAULT_SERVICE_MINUTES = 30
SEARCH_LIMIT = 20


# ---------------------------------------------------------------- phones

def phone_digits(phone: Column) -> Column:
    """ASCII digits of a phone; a leading 1 of an 11-digit number is dropped; null gives ''."""
    d = F.regexp_replace(F.coalesce(phone, F.lit("")), "[^0-9]", "")
    return F.when((F.length(d) == 11) & d.startswith("1"), F.substring(d, 2, 10)).otherwise(d)


def phone_display(digits: Column) -> Column:
    """'(AAA) BBB-CCCC' for ten digits, otherwise the digits unchanged."""
    return F.when(F.length(digits) == 10, F.concat(
        F.lit("("), F.substring(digits, 1, 3), F.lit(") "), F.substring(digits, 4, 3),
        F.lit("-"), F.substring(digits, 7, 4))).otherwise(digits)


def normalize_phones(df: DataFrame, col: str = "phone", key: str = "id") -> DataFrame:
    """Phone cleaning as a column job: digits, display form and validity of every phone."""
    digits = phone_digits(F.col(col))
    return df.select(F.col(key).alias("customer_id"), F.col(col).alias("phone"),
                     digits.alias("digits"), phone_display(digits).alias("display"),
                     (F.length(digits) == 10).alias("is_valid"))


# ---------------------------------------------------------------- lists

def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    return F.trim(F.concat(F.coalesce(F.col(first), F.lit("")), F.lit(" "),
                           F.coalesce(F.col(last), F.lit(""))))


def list_customers(t: Tables) -> DataFrame:
    """Active customers, newest first."""
    return (t.customers.filter(R.is_true("is_active"))
            .select(F.col("id").alias("customer_id"), full_name().alias("full_name"), "phone",
                    "phone_digits", "email", "visit_count", "total_spent", "created_at")
            .orderBy(F.col("created_at").desc(), F.col("customer_id").asc()))


def list_staff(t: Tables, is_active: bool | None = None) -> DataFrame:
    """Staff by first then last name; password data is never read."""
    s = t.staff
    if is_active is not None:
        s = s.filter(R.is_true("is_active") == F.lit(is_active))
    return (s.select(F.col("id").alias("staff_id"), "first_name", "last_name", "email", "phone",
                     "role", "color", "commission_rate", "is_active")
            .orderBy("first_name", "last_name", "staff_id"))


def list_services(t: Tables) -> DataFrame:
    """The whole catalog by name, archived services included."""
    return (t.services.select(F.col("id").alias("service_id"), "name", "category",
                              "duration_min", "price", "supply_charge", "description",
                              "is_active")
            .orderBy("name", "service_id"))


# ---------------------------------------------------------------- customers

_CUSTOMER_BODY = {
    "firstName": Q.TEXT, "lastName": Q.TEXT, "phone": Q.TEXT, "email": Q.TEXT,
    "birthday": T.DateType(), "notes": Q.TEXT, "internalNotes": Q.TEXT,
    "loyaltyPoints": Q.INT, "visitCount": Q.INT, "totalSpent": Q.NUM, "isActive": Q.BOOL,
}


def _customer_numbers() -> dict[str, Column]:
    """Stored forms of the counters in a customer request, absent and null ones as 0."""
    return {"loyalty_points": R.to_whole(F.coalesce(Q.field("loyaltyPoints"), F.lit(0))),
            "visit_count": R.to_whole(F.coalesce(Q.field("visitCount"), F.lit(0))),
            "total_spent": R.to_money(F.coalesce(Q.field("totalSpent"), F.lit(0)))}


def _number_too_large() -> Column:
    return reduce(or_, [stored.isNull() for stored in _customer_numbers().values()])


def _first_claims(cmds: DataFrame, key: str, eligible: Column) -> DataFrame:
    """Per value of `key`, the order of the first eligible command claiming it."""
    return (cmds.filter(eligible).groupBy(key)
            .agg(F.min(Q.order_key()).alias("claim")))


def ingest_customers(t: Tables) -> Applied:
    """Create customers; phone must be present, valid and unused; names required."""
    cmds = Q.body_fields(Q.commands(t.api_requests, "create_customer"), _CUSTOMER_BODY)
    cmds = cmds.withColumn("digits", phone_digits(Q.field("phone")))
    existing = t.customers.select(F.col("phone_digits").alias("e_digits")).distinct()
    cmds = (cmds.join(existing, F.col("digits") == F.col("e_digits"), "left")
            .withColumn("taken", F.col("e_digits").isNotNull())
            .withColumn("bad_name", R.is_blank(Q.field("firstName")) | R.is_blank(Q.field("lastName")))
            .withColumn("bad_number", _number_too_large()))
    phone_ok = (F.length("digits") == 10) & ~F.col("taken")
    claims = _first_claims(cmds, "digits", phone_ok & ~F.col("bad_name") & ~F.col("bad_number"))
    cmds = cmds.join(claims, "digits", "left").withColumn("order", Q.order_key())
    reason = Q.first_failure(
        (F.col("digits") == "", "MISSING_PHONE"),
        (F.length("digits") != 10, "INVALID_PHONE"),
        (F.col("taken") | (F.col("claim").isNotNull() & (F.col("claim") < F.col("order"))),
         "DUPLICATE_PHONE"),
        (F.col("bad_name"), "MISSING_NAME"), (F.col("bad_number"), "INVALID_NUMBER"))
    cmds = cmds.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())

    def keep(c: Column) -> Column:
        return F.when(F.col("accepted"), c)

    result = cmds.select(
        "request_id", "accepted", "reason",
        keep(F.col("target_id")).alias("customer_id"),
        keep(R.blank_to_null(Q.field("firstName"))).alias("first_name"),
        keep(R.blank_to_null(Q.field("lastName"))).alias("last_name"),
        keep(phone_display(F.col("digits"))).alias("phone"),
        keep(F.col("digits")).alias("phone_digits"),
        keep(R.blank_to_null(Q.field("email"))).alias("email"),
        keep(Q.field("birthday")).alias("birthday"),
        *[keep(stored).alias(name) for name, stored in _customer_numbers().items()],
        keep(F.coalesce(Q.field("isActive"), F.lit(True))).alias("is_active"),
    )
    new = (cmds.filter(F.col("accepted")).select(
        F.col("target_id").alias("id"), R.blank_to_null(Q.field("firstName")).alias("first_name"),
        R.blank_to_null(Q.field("lastName")).alias("last_name"),
        phone_display(F.col("digits")).alias("phone"), F.col("digits").alias("phone_digits"),
        R.blank_to_null(Q.field("email")).alias("email"), Q.field("birthday").alias("birthday"),
        R.blank_to_null(Q.field("notes")).alias("notes"),
        F.lit(None).cast("string").alias("internal_notes"),
        *[stored.alias(name) for name, stored in _customer_numbers().items()],
        F.lit(None).cast("string").alias("preferred_staff_id"),
        F.lit(None).cast("timestamp").alias("last_visit_at"),
        F.coalesce(Q.field("isActive"), F.lit(True)).alias("is_active"),
        F.col("requested_at").alias("created_at"), F.col("requested_at").alias("updated_at")))
    return Applied(result, Q.rejects(cmds), {"customers": t.customers.unionByName(new)})


def patch_customers(t: Tables) -> Applied:
    """Absent fields stay, null or empty clears, and a new phone must have no other owner."""
    cmds = Q.body_fields(Q.commands(t.api_requests, "patch_customer"), _CUSTOMER_BODY)
    cust = t.customers.select(F.col("id").alias("c_id"), F.col("phone_digits").alias("c_digits"))
    phone_set = Q.given("phone") & (Q.field("phone") != F.lit(""))
    cmds = (cmds.join(cust, F.col("target_id") == F.col("c_id"), "left")
            .withColumn("phone_set", phone_set)
            .withColumn("digits", F.when(phone_set, phone_digits(Q.field("phone"))))
            .withColumn("bad_name",
                        (Q.has("firstName") & R.is_blank(Q.field("firstName")))
                        | (Q.has("lastName") & R.is_blank(Q.field("lastName"))))
            .withColumn("bad_number", _number_too_large()))
    # Exported owners of each number other than the patched customer.
    owners = (t.customers.filter(F.col("phone_digits").isNotNull())
              .groupBy(F.col("phone_digits").alias("o_digits"))
              .agg(F.min("id").alias("o_min"), F.max("id").alias("o_max")))
    cmds = cmds.join(owners, F.col("digits") == F.col("o_digits"), "left")
    other_owner = F.col("o_min").isNotNull() & ((F.col("o_min") != F.col("target_id"))
                                                | (F.col("o_max") != F.col("target_id")))
    changes = F.col("phone_set") & (F.col("digits") != F.coalesce(F.col("c_digits"), F.lit("")))
    stateless_ok = (F.col("c_id").isNotNull() & ~(F.col("phone_set") & (F.col("digits") == ""))
                    & ~F.col("bad_name") & ~F.col("bad_number"))
    claims = (cmds.filter(stateless_ok & changes & ~other_owner)
              .groupBy("digits").agg(F.min_by(F.struct(Q.order_key().alias("o"),
                                                       F.col("target_id").alias("by")),
                                              Q.order_key()).alias("claim")))
    cmds = cmds.join(claims, "digits", "left").withColumn("order", Q.order_key())
    claimed_by_other = (F.col("claim").isNotNull() & (F.col("claim.by") != F.col("target_id"))
                        & (F.col("claim.o") < F.col("order")))
    # A customer who has moved to another number may not return to one that others share.
    moves = (cmds.filter(stateless_ok & changes & ~other_owner & ~claimed_by_other)
             .groupBy(F.col("target_id").alias("m_id")).agg(F.min("order").alias("moved")))
    cmds = cmds.join(moves, F.col("target_id") == F.col("m_id"), "left")
    changes = changes | (F.col("phone_set") & F.coalesce(F.col("moved") < F.col("order"), F.lit(False)))
    reason = Q.first_failure(
        (F.col("c_id").isNull(), "NOT_FOUND"),
        (F.col("phone_set") & (F.col("digits") == ""), "INVALID_PHONE"),
        (changes & (other_owner | claimed_by_other), "DUPLICATE_PHONE"),
        (F.col("bad_name"), "MISSING_NAME"), (F.col("bad_number"), "INVALID_NUMBER"))
    cmds = cmds.withColumn("reason", reason)
    ok = cmds.filter(F.col("reason").isNull())
    text = {"first_name": "firstName", "last_name": "lastName", "email": "email",
            "notes": "notes", "internal_notes": "internalNotes"}
    fields = {c: (R.blank_to_null(Q.field(k)), Q.has(k)) for c, k in text.items()}
    fields["phone"] = (phone_display(F.col("digits")), F.col("phone_set"))
    fields["phone_digits"] = (F.col("digits"), F.col("phone_set"))
    given = {"loyalty_points": "loyaltyPoints", "visit_count": "visitCount", "total_spent": "totalSpent"}
    fields.update({c: (stored, Q.has(given[c])) for c, stored in _customer_numbers().items()})
    fields["is_active"] = (Q.field("isActive"), Q.field("isActive").isNotNull())
    folded = fold_fields(ok, "target_id", Q.order_key(), fields)
    c = t.customers
    joined = c.join(folded, c["id"] == folded["target_id"], "left")
    cols = [f.name for f in c.schema.fields]
    new = joined.select(*[merged(n, c[n]).alias(n) if n in fields else
                          (F.coalesce(F.col("last_at"), c["updated_at"]).alias(n) if n == "updated_at"
                           else c[n]) for n in cols], "last_request_id")
    result = (new.filter(F.col("last_request_id").isNotNull())
              .select(F.col("last_request_id").alias("request_id"), F.col("id").alias("customer_id"),
                      "first_name", "last_name", "phone", "phone_digits", "email", "birthday",
                      "loyalty_points", "visit_count", "total_spent", "is_active"))
    return Applied(result, Q.rejects(cmds), {"customers": new.drop("last_request_id")})


# ---------------------------------------------------------------- staff

_STAFF_BODY = {
    "firstName": Q.TEXT, "lastName": Q.TEXT, "email": Q.TEXT, "phone": Q.TEXT, "role": Q.TEXT,
    "color": Q.TEXT, "commissionRate": Q.NUM, "availableServiceCategories": T.ArrayType(T.StringType()),
    "isActive": Q.BOOL,
}


def _valid_role(c: Column) -> Column:
    return F.coalesce(c.isin(*R.STAFF_ROLES), F.lit(False))


def _availability() -> Column:
    raw = Q.raw("availability")
    return F.when(F.coalesce(F.ltrim(raw).startswith("["), F.lit(False)), raw).otherwise(F.lit("[]"))


def ingest_staff(t: Tables) -> Applied:
    """Create staff; the id is the phone digits, with role, phone and uniqueness checks."""
    cmds = Q.body_fields(Q.commands(t.api_requests, "create_staff"), _STAFF_BODY)
    cmds = cmds.withColumn("digits", phone_digits(Q.field("phone")))
    existing = t.staff.select(F.col("id").alias("e_id"))
    cmds = cmds.join(existing, F.col("digits") == F.col("e_id"), "left")
    bad_name = R.is_empty(Q.field("firstName")) | R.is_empty(Q.field("lastName"))
    bad_role = Q.has("role") & ~_valid_role(Q.field("role"))
    rate = F.round(F.coalesce(Q.field("commissionRate"), F.lit(0)), 2).try_cast("decimal(5,2)")
    passes = ~bad_name & ~bad_role & (F.length("digits") == 10) & F.col("e_id").isNull() & rate.isNotNull()
    claims = _first_claims(cmds, "digits", passes)
    cmds = cmds.join(claims, "digits", "left").withColumn("order", Q.order_key())
    reason = Q.first_failure(
        (bad_name, "MISSING_NAME"), (bad_role, "INVALID_ROLE"),
        (F.col("digits") == "", "MISSING_PHONE"), (F.length("digits") != 10, "INVALID_PHONE"),
        (F.col("e_id").isNotNull() | (F.col("claim") < F.col("order")), "DUPLICATE_PHONE"),
        (rate.isNull(), "INVALID_RATE"))
    cmds = cmds.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    cats = F.coalesce(Q.field("availableServiceCategories"), F.array().cast("array<string>"))
    values = {
        "staff_id": F.col("digits"),
        "first_name": R.js_trim(Q.field("firstName")),
        "last_name": R.js_trim(Q.field("lastName")),
        "email": R.blank_to_null(Q.field("email")),
        "phone": phone_display(F.col("digits")),
        "phone_digits": F.col("digits"),
        "role": F.when(Q.has("role"), Q.field("role")).otherwise(F.lit("STAFF")),
        "color": F.when(Q.has("color"), Q.field("color")).otherwise(F.lit(DEFAULT_STAFF_COLOR)),
        "commission_rate": rate,
        "availability": _availability(),
        "available_service_categories": cats,
        "is_active": F.coalesce(Q.field("isActive"), F.lit(True)),
    }
    result = cmds.select("request_id", "accepted", "reason",
                         *[F.when(F.col("accepted"), v).alias(k) for k, v in values.items()])
    new = cmds.filter(F.col("accepted")).select(
        *[v.alias("id" if k == "staff_id" else k) for k, v in values.items()],
        F.col("requested_at").alias("created_at"), F.col("requested_at").alias("updated_at"))
    new = new.select(*[f.name for f in t.staff.schema.fields])
    return Applied(result, Q.rejects(cmds), {"staff": t.staff.unionByName(new)})


def patch_staff(t: Tables) -> Applied:
    """Absent fields stay; the phone stays locked to the id; the merged role is re-checked."""
    cmds = Q.body_fields(Q.commands(t.api_requests, "patch_staff"), _STAFF_BODY)
    staff = t.staff.select(F.col("id").alias("s_id"), F.col("role").alias("s_role"))
    cmds = cmds.join(staff, F.col("target_id") == F.col("s_id"), "left")
    locked = Q.given("phone") & (phone_digits(Q.field("phone")) != F.col("target_id"))
    found = F.col("s_id").isNotNull()
    sets_valid_role = found & ~locked & Q.has("role") & _valid_role(Q.field("role"))
    first_role = (cmds.filter(sets_valid_role).groupBy(F.col("target_id").alias("r_target"))
                  .agg(F.min(Q.order_key()).alias("first_role")))
    cmds = (cmds.join(first_role, F.col("target_id") == F.col("r_target"), "left")
            .withColumn("order", Q.order_key()))
    current_valid = _valid_role(F.col("s_role")) | F.coalesce(F.col("first_role") < F.col("order"), F.lit(False))
    role_ok = F.when(Q.has("role"), _valid_role(Q.field("role"))).otherwise(current_valid)
    reason = Q.first_failure((~found, "NOT_FOUND"), (locked, "PHONE_ID_LOCKED"),
                             (~role_ok, "INVALID_ROLE"))
    cmds = cmds.withColumn("reason", reason)
    ok = cmds.filter(F.col("reason").isNull())
    fields = {
        "first_name": (R.js_trim(Q.field("firstName")), Q.has("firstName")),
        "last_name": (R.js_trim(Q.field("lastName")), Q.has("lastName")),
        "email": (R.blank_to_null(Q.field("email")), Q.has("email")),
        "phone": (phone_display(F.col("target_id")), Q.has("phone")),
        "role": (Q.field("role"), Q.has("role")),
        "color": (Q.field("color"), Q.has("color")),
        "availability": (_availability(), Q.has("availability")),
        "available_service_categories": (Q.field("availableServiceCategories"),
                                         Q.has("availableServiceCategories")),
        "is_active": (Q.field("isActive"), Q.field("isActive").isNotNull()),
    }
    folded = fold_fields(ok, "target_id", Q.order_key(), fields)
    s = t.staff
    joined = s.join(folded, s["id"] == folded["target_id"], "left")
    cols = [f.name for f in s.schema.fields]
    new = joined.select(*[merged(n, s[n]).alias(n) if n in fields else
                          (F.coalesce(F.col("last_at"), s["updated_at"]).alias(n) if n == "updated_at"
                           else s[n]) for n in cols], "commands")
    result = (new.filter(F.col("commands").isNotNull())
              .select(F.col("id").alias("staff_id"), "first_name", "last_name", "email", "phone",
                      "role", "color", "commission_rate", "is_active",
                      F.col("commands").alias("patches_applied")))
    return Applied(result, Q.rejects(cmds), {"staff": new.drop("commands")})


# ---------------------------------------------------------------- services

_SERVICE_BODY = {"name": Q.TEXT, "category": Q.TEXT, "durationMin": Q.NUM, "price": Q.NUM,
                 "supplyCharge": Q.NUM, "description": Q.TEXT, "isActive": Q.BOOL}


def _bad_number(name: str, minimum_exclusive: bool) -> Column:
    v = Q.field(name)
    # Values above zero are stored as whole numbers, so a part of one is too small.
    bad_value = (v < 1) | R.to_whole(v).isNull() if minimum_exclusive else (v < 0) | R.to_money(v).isNull()
    return Q.given(name) & (v.isNull() | bad_value)


def ingest_services(t: Tables) -> Applied:
    """Add services; name and category required, duration > 0, amounts >= 0."""
    cmds = Q.body_fields(Q.commands(t.api_requests, "create_service"), _SERVICE_BODY)
    reason = Q.first_failure(
        (R.is_blank(Q.field("name")), "MISSING_NAME"),
        (R.is_blank(Q.field("category")), "MISSING_CATEGORY"),
        (_bad_number("durationMin", True), "INVALID_DURATION"),
        (_bad_number("price", False), "INVALID_PRICE"),
        (_bad_number("supplyCharge", False), "INVALID_SUPPLY_CHARGE"))
    cmds = cmds.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    values = {
        "service_id": F.col("target_id"),
        "name": R.js_trim(Q.field("name")),
        "category": R.js_trim(Q.field("category")),
        "duration_min": R.to_whole(F.coalesce(Q.field("durationMin"), F.lit(DEFAULT_SERVICE_MINUTES))),
        "price": R.to_money(F.coalesce(Q.field("price"), F.lit(0))),
        "supply_charge": R.to_money(F.coalesce(Q.field("supplyCharge"), F.lit(0))),
        "description": R.blank_to_null(Q.field("description")),
        "is_active": F.lit(True),
    }
    result = cmds.select("request_id", "accepted", "reason",
                         *[F.when(F.col("accepted"), v).alias(k) for k, v in values.items()])
    new = cmds.filter(F.col("accepted")).select(
        *[v.alias("id" if k == "service_id" else k) for k, v in values.items()],
        F.col("requested_at").alias("created_at"), F.col("requested_at").alias("updated_at"))
    return Applied(result, Q.rejects(cmds), {"services": t.services.unionByName(new)})


def service_edits(t: Tables) -> DataFrame:
    """Catalog edits with the first rule each breaks."""
    cmds = Q.body_fields(Q.commands(t.api_requests, "patch_service"), _SERVICE_BODY)
    svc = t.services.select(F.col("id").alias("s_id"))
    cmds = cmds.join(svc, F.col("target_id") == F.col("s_id"), "left")
    reason = Q.first_failure(
        (F.col("s_id").isNull(), "NOT_FOUND"),
        (Q.has("name") & R.is_blank(Q.field("name")), "MISSING_NAME"),
        (Q.has("category") & R.is_blank(Q.field("category")), "MISSING_CATEGORY"),
        (_bad_number("durationMin", True), "INVALID_DURATION"),
        (_bad_number("price", False), "INVALID_PRICE"),
        (_bad_number("supplyCharge", False), "INVALID_SUPPLY_CHARGE"),
        (Q.has("isActive") & Q.field("isActive").isNull(), "INVALID_ACTIVE"))
    return cmds.withColumn("reason", reason)


def service_edit_fields() -> dict[str, tuple[Column, Column]]:
    """Per catalog column, the value an edit gives it and whether it sets it."""
    return {
        "name": (R.js_trim(Q.field("name")), Q.has("name")),
        "category": (R.js_trim(Q.field("category")), Q.has("category")),
        "duration_min": (R.to_whole(Q.field("durationMin")), Q.given("durationMin")),
        "price": (R.to_money(F.coalesce(Q.field("price"), F.lit(0))), Q.has("price")),
        "supply_charge": (R.to_money(F.coalesce(Q.field("supplyCharge"), F.lit(0))), Q.has("supplyCharge")),
        "description": (R.js_trim(Q.field("description")),
                        Q.given("description") & (Q.field("description") != F.lit(""))),
        "is_active": (Q.field("isActive"), Q.has("isActive")),
    }


def patch_services(t: Tables) -> Applied:
    """Per-field checks on the fields given; booked lines keep their snapshots."""
    cmds = service_edits(t)
    ok = cmds.filter(F.col("reason").isNull())
    fields = service_edit_fields()
    folded = fold_fields(ok, "target_id", Q.order_key(), fields)
    s = t.services
    joined = s.join(folded, s["id"] == folded["target_id"], "left")
    cols = [f.name for f in s.schema.fields]
    new = joined.select(*[merged(n, s[n]).alias(n) if n in fields else
                          (F.coalesce(F.col("last_at"), s["updated_at"]).alias(n) if n == "updated_at"
                           else s[n]) for n in cols], "last_request_id")
    result = (new.filter(F.col("last_request_id").isNotNull())
              .select(F.col("last_request_id").alias("request_id"), F.lit(True).alias("accepted"),
                      F.lit(None).cast("string").alias("reason"), F.col("id").alias("service_id"),
                      "name", "category", "duration_min", "price", "supply_charge", "description",
                      "is_active"))
    return Applied(result, Q.rejects(cmds), {"services": new.drop("last_request_id")})


# ---------------------------------------------------------------- archiving

_ARCHIVE_KINDS = {"archive_customer": ("customer", "customers"),
                  "archive_staff": ("staff", "staff"),
                  "archive_service": ("service", "services")}


def archive_entities(t: Tables) -> Applied:
    """Soft-delete customers, staff and services; unknown ids are rejected."""
    results, rejected, tables = [], [], {}
    for kind, (entity, table) in _ARCHIVE_KINDS.items():
        cmds = Q.commands(t.api_requests, kind)
        rows = t[table].select(F.col("id").alias("e_id"), F.col("is_active").alias("was_active"))
        cmds = (cmds.join(rows, F.col("target_id") == F.col("e_id"), "left")
                .withColumn("reason", Q.first_failure((F.col("e_id").isNull(), "NOT_FOUND"))))
        rejected.append(Q.rejects(cmds))
        done = (cmds.filter(F.col("reason").isNull()).groupBy(F.col("target_id").alias("entity_id"))
                .agg(F.min("requested_at").alias("archived_at"), F.first("was_active").alias("was_active")))
        results.append(done.select(F.lit(entity).alias("entity"), "entity_id", "was_active",
                                   "archived_at"))
        base = t[table]
        marked = base.join(done.select("entity_id", "archived_at"),
                           base["id"] == F.col("entity_id"), "left")
        tables[table] = marked.select(
            *[F.when(F.col("entity_id").isNotNull(), F.lit(False)).otherwise(base["is_active"])
              .alias("is_active") if f.name == "is_active" else
              (F.coalesce(F.col("archived_at"), base["updated_at"]).alias("updated_at")
               if f.name == "updated_at" else base[f.name]) for f in base.schema.fields])
    result = results[0].unionByName(results[1]).unionByName(results[2])
    return Applied(result, rejected[0].unionByName(rejected[1]).unionByName(rejected[2]), tables)


# ---------------------------------------------------------------- search

_GRAM = 8


def _substring_at(s: Column, k: int):
    return lambda i: F.substring(s, i, F.lit(k))


def _grams(text: Column, lengths: list[int]) -> Column:
    """Every substring of the given lengths of the text, as an array (empty for null)."""
    s = F.coalesce(text, F.lit(""))
    empty = F.array().cast("array<string>")
    return F.flatten(F.array(*[
        F.when(F.length(s) >= k, F.transform(F.sequence(F.lit(1), F.length(s) - F.lit(k - 1)),
                                              _substring_at(s, k))).otherwise(empty)
        for k in lengths] or [empty]))


def search_customers(t: Tables, k: int = SEARCH_LIMIT) -> DataFrame:
    """The best `k` active customers per search request.

    Each different term is searched once. Candidates are found by an equi-join
    on the start of the needle (its "gram") against the grams of customer names,
    emails and phone digits, then checked with a literal `contains`; there is no
    pairing of every term with every customer. The matches carry what ranks them,
    so Spark limits them to `k` per term and partition before any shuffle.
    """
    cmds = Q.body_fields(Q.commands(t.api_requests, "search_customers"), {"q": Q.TEXT})
    requests = (cmds.withColumn("term", R.js_trim(Q.field("q")))
                .filter(F.col("request_id").isNotNull() & F.col("term").isNotNull() & (F.col("term") != ""))
                .select("request_id", F.lower("term").alias("words"), phone_digits(F.col("term")).alias("digits")))

    def searched(field: str, needle: str) -> Column:
        return F.struct(F.lit(field).alias("field"), F.col(needle).alias("needle"))

    by_name = searched("name", "words")
    # Written, so that the join sees how few the needles are and need not shuffle the customers' grams.
    needles = written(requests.select("words", "digits").distinct()
                      .select("words", "digits", F.explode(
                          F.when(F.col("digits") == "", F.array(by_name))
                          .otherwise(F.array(by_name, searched("email", "words"), searched("phone", "digits")))).alias("n"))
                      .select("words", "digits", "n.field", "n.needle", F.substring("n.needle", 1, _GRAM).alias("gram")),
                      "search-needles")
    # Only the gram lengths some needle uses (at most `_GRAM` values) are indexed.
    lengths = sorted(r[0] for r in needles.select(F.length("gram")).distinct().collect())

    active = t.customers.filter(R.is_true("is_active") & F.col("id").isNotNull()).select(
        F.col("id").alias("customer_id"), full_name().alias("full_name"), "phone_digits", "created_at",
        F.lower(full_name()).alias("name"), F.lower("email").alias("email"))
    grams = active.select("*", F.explode(F.array(*[
        F.struct(F.lit(field).alias("field"), F.array_distinct(_grams(F.col(text), lengths)).alias("grams"))
        for field, text in (("name", "name"), ("email", "email"), ("phone", "phone_digits"))])).alias("f"))
    index = grams.select("customer_id", "full_name", "phone_digits", "created_at", "name", "email",
                         "f.field", F.explode("f.grams").alias("gram"))
    in_name = F.col("name").contains(F.col("words"))
    in_email = F.coalesce(F.col("email").contains(F.col("words")), F.lit(False))
    # A customer found by several fields counts for the first of them.
    found = (F.when(F.col("field") == "name", in_name)
             .when(F.col("field") == "email", in_email & ~in_name)
             .otherwise(F.col("phone_digits").contains(F.col("needle")) & ~in_name & ~in_email))
    matches = index.join(needles, ["field", "gram"]).filter(found).select(
        "words", "digits", "customer_id", "full_name", "phone_digits", "created_at",
        ((F.col("digits") != "") & F.coalesce(F.col("phone_digits") == F.col("digits"), F.lit(False))).alias("exact"))
    w = Window.partitionBy("words", "digits").orderBy(F.col("exact").desc(), F.col("created_at").desc(),
                                                      F.col("customer_id").asc())
    best = matches.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return (requests.join(best, ["words", "digits"])
            .select("request_id", F.col("rank").cast("int").alias("rank"), "customer_id",
                    "full_name", "phone_digits")
            .orderBy("request_id", "rank"))
