"""Declared schemas of the salon tables.

Every table is read with one of these, never with an inferred schema. Money is
decimal(12,2); timestamps are instants (Spark TIMESTAMP); ids are text.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
B = T.BooleanType()
D = T.DateType()
TS = T.TimestampType()
MONEY = T.DecimalType(12, 2)
QTY = T.DecimalType(12, 4)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


STAFF = _struct(
    ("id", S), ("first_name", S), ("last_name", S), ("email", S), ("phone", S),
    ("phone_digits", S), ("role", S), ("color", S), ("commission_rate", T.DecimalType(5, 2)),
    ("availability", S), ("available_service_categories", T.ArrayType(S)), ("is_active", B),
    ("created_at", TS), ("updated_at", TS),
)

SERVICES = _struct(
    ("id", S), ("name", S), ("category", S), ("duration_min", I), ("price", MONEY),
    ("supply_charge", MONEY), ("description", S), ("is_active", B), ("created_at", TS),
    ("updated_at", TS),
)

CUSTOMERS = _struct(
    ("id", S), ("first_name", S), ("last_name", S), ("phone", S), ("phone_digits", S),
    ("email", S), ("birthday", D), ("notes", S), ("internal_notes", S), ("loyalty_points", I),
    ("visit_count", I), ("total_spent", MONEY), ("preferred_staff_id", S),
    ("last_visit_at", TS), ("is_active", B), ("created_at", TS), ("updated_at", TS),
)

# Columns of the first schema version of appointments, before discounts,
# private bookings and lifecycle timestamps were added.
APPOINTMENTS_V1_COLUMNS = (
    "id", "customer_id", "staff_id", "staff_name", "appointment_date", "start_at", "end_at",
    "status", "notes", "reception_note", "source", "service_total", "discount_total",
    "tax_total", "tip_total", "grand_total", "payment_status", "created_by_staff_id",
    "is_active", "created_at", "updated_at",
)

APPOINTMENTS = _struct(
    ("id", S), ("appointment_date", D), ("start_at", TS), ("end_at", TS), ("status", S),
    ("source", S), ("payment_status", S), ("service_total", MONEY), ("tax_total", MONEY),
    ("tip_total", MONEY), ("grand_total", MONEY), ("discount", MONEY), ("discount_note", S),
    ("customer_booked", B), ("has_private_booking", B), ("checked_in_at", TS),
    ("actual_start_at", TS), ("actual_end_at", TS), ("booking_code", S), ("note", S),
    ("reception_note", S), ("technician_note", S), ("created_by_staff_id", S),
    ("created_at", TS), ("updated_at", TS), ("customer_id", S), ("staff_id", S),
    ("staff_name", S), ("notes", S), ("discount_total", MONEY), ("is_active", B),
)

PARTICIPANTS = _struct(
    ("id", S), ("appointment_id", S), ("customer_id", S), ("customer_name_snapshot", S),
    ("customer_phone_snapshot", S), ("is_vip_snapshot", B), ("position_no", I),
    ("created_at", TS), ("updated_at", TS),
)

LINES = _struct(
    ("id", S), ("appointment_id", S), ("appointment_participant_id", S), ("service_id", S),
    ("service_name_snapshot", S), ("category_snapshot", S), ("duration_min_snapshot", I),
    ("price_snapshot", MONEY), ("supply_charge_snapshot", MONEY), ("assigned_staff_id", S),
    ("assigned_staff_name", S), ("is_private_booking", B), ("private_booking_staff_id", S),
    ("sequence_no", I), ("parallel_group", I), ("status", S), ("started_at", TS),
    ("completed_at", TS), ("override_reason", S), ("override_by_staff_id", S),
    ("overridden_at", TS), ("notes", S), ("is_upsell", B), ("created_at", TS),
    ("updated_at", TS),
)

PAYMENTS = _struct(
    ("id", S), ("appointment_id", S), ("customer_id", S), ("amount", MONEY),
    ("tip_amount", MONEY), ("tax_amount", MONEY), ("method", S), ("status", S),
    ("reference_no", S), ("notes", S), ("note", S), ("paid_at", TS),
    ("created_by_staff_id", S), ("gift_card_id", S), ("created_at", TS), ("updated_at", TS),
)

GIFT_CARDS = _struct(
    ("id", S), ("code", S), ("customer_id", S), ("initial_balance", MONEY),
    ("remaining_balance", MONEY), ("status", S), ("notes", S), ("purchased_at", TS),
    ("expires_at", TS), ("created_by_staff_id", S), ("created_at", TS), ("updated_at", TS),
)

GIFT_CARD_TRANSACTIONS = _struct(
    ("id", S), ("gift_card_id", S), ("appointment_id", S), ("transaction_type", S),
    ("amount", MONEY), ("balance_before", MONEY), ("balance_after", MONEY), ("note", S),
    ("created_by_staff_id", S), ("created_at", TS),
)

COMMISSIONS = _struct(
    ("id", S), ("appointment_id", S), ("appointment_service_id", S),
    ("appointment_participant_id", S), ("staff_id", S), ("staff_name_snapshot", S),
    ("service_id", S), ("service_name_snapshot", S), ("line_price", MONEY),
    ("commission_rate", T.DecimalType(6, 2)), ("commission_amount", MONEY), ("note", S),
    ("payroll_period_id", S), ("created_at", TS),
)

PAYROLL_PERIODS = _struct(
    ("id", S), ("start_date", D), ("end_date", D), ("status", S), ("note", S),
    ("created_at", TS), ("updated_at", TS),
)

API_REQUESTS = _struct(
    ("request_id", L), ("requested_at", TS), ("received_at", TS), ("kind", S),
    ("target_id", S), ("actor_staff_id", S), ("body", S),
)

# Tables that exist only as job outputs (payroll runs, the supply catalog and its
# bill of materials); they are never part of an export.
SUPPLIES = _struct(
    ("id", S), ("name", S), ("sku", S), ("category", S), ("unit", S), ("brand", S),
    ("cost_per_unit", QTY), ("stock_on_hand", QTY), ("reorder_level", QTY),
    ("reorder_qty", QTY), ("note", S), ("is_active", B), ("created_at", TS), ("updated_at", TS),
)

SERVICE_SUPPLY_USAGE = _struct(
    ("service_id", S), ("supply_id", S), ("qty_per_service", QTY),
    ("waste_pct", T.DecimalType(8, 4)), ("note", S), ("created_at", TS), ("updated_at", TS),
)

PAYROLL_STAFF = _struct(
    ("payroll_period_id", S), ("staff_id", S), ("total_services", L),
    ("total_revenue", T.DecimalType(18, 2)), ("commission_amount", T.DecimalType(18, 2)),
    ("tip_amount", T.DecimalType(18, 2)), ("bonus", T.DecimalType(18, 2)),
    ("deduction", T.DecimalType(18, 2)), ("net_pay", T.DecimalType(18, 2)), ("status", S),
    ("payment_method", S), ("payment_date", TS), ("payment_note", S),
)

EXPORTED = {
    "staff": STAFF,
    "services": SERVICES,
    "customers": CUSTOMERS,
    "appointments": APPOINTMENTS,
    "appointment_participants": PARTICIPANTS,
    "appointment_services": LINES,
    "payments": PAYMENTS,
    "gift_cards": GIFT_CARDS,
    "gift_card_transactions": GIFT_CARD_TRANSACTIONS,
    "service_commissions": COMMISSIONS,
    "payroll_periods": PAYROLL_PERIODS,
    "api_requests": API_REQUESTS,
}

DERIVED = {
    "supplies": SUPPLIES,
    "service_supply_usage": SERVICE_SUPPLY_USAGE,
    "payroll_staff": PAYROLL_STAFF,
}

# Columns each exported table declares NOT NULL.
NOT_NULL = {
    "staff": ("created_at", "first_name", "id", "is_active", "last_name", "phone",
              "phone_digits", "role", "updated_at"),
    "services": ("category", "created_at", "duration_min", "id", "is_active", "name", "price",
                 "supply_charge", "updated_at"),
    "customers": ("created_at", "first_name", "id", "is_active", "last_name", "loyalty_points",
                  "total_spent", "updated_at", "visit_count"),
    "appointments": ("appointment_date", "created_at", "discount_total", "end_at", "grand_total",
                     "id", "is_active", "payment_status", "service_total", "start_at", "status",
                     "tax_total", "tip_total", "updated_at"),
    "appointment_participants": ("appointment_id", "created_at", "customer_name_snapshot", "id",
                                 "updated_at"),
    "appointment_services": ("appointment_id", "created_at", "duration_min_snapshot", "id",
                             "is_upsell", "price_snapshot", "service_name_snapshot",
                             "supply_charge_snapshot", "updated_at"),
    "payments": ("amount", "created_at", "id", "method", "paid_at", "status", "tax_amount",
                 "tip_amount", "updated_at"),
    "gift_cards": ("code", "created_at", "id", "initial_balance", "purchased_at",
                   "remaining_balance", "status", "updated_at"),
    "gift_card_transactions": ("amount", "balance_after", "balance_before", "created_at",
                               "gift_card_id", "id", "transaction_type"),
    "service_commissions": ("appointment_id", "appointment_service_id", "commission_amount",
                            "commission_rate", "created_at", "id", "line_price", "staff_id"),
    "payroll_periods": ("created_at", "end_date", "id", "start_date", "status", "updated_at"),
    "api_requests": ("body", "kind", "received_at", "request_id", "requested_at"),
}
