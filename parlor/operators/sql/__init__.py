"""Reference SQL for the report queries, written independently in DuckDB's dialect.

Each file states what one query returns over the exported tables (registered
as views under their table names), with the standing report parameters:
calendar 2024 and the dashboard day 2024-12-14. Tests compare the Spark jobs
with these statements.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    """Query names with a statement; files starting with `_` are shared parts."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))


def _body(name: str) -> str:
    """A statement without its leading comment line, for use as a subquery."""
    return "\n".join(line for line in load(name).splitlines() if not line.startswith("--"))


def _compose(name: str) -> str:
    return (load(name).replace("{current_supplies}", _body("_current_supplies"))
            .replace("{supply_usage}", _body("supply_usage")))


def _block(name: str) -> str:
    return "(" + load(name).split("\n", 1)[1] + ")"


def owner_summary() -> str:
    """The owner summary as the side-by-side join of its block statements."""
    return (
        "SELECT DATE '2024-01-01' AS date_from, DATE '2024-12-31' AS date_to, s.*, p.*, r.*, v.*, "
        "o.*, c.*, d.*, a.*, u.*, g.liability AS gift_card_liability, x.* FROM "
        + ", ".join(f"{_block(n)} {alias}" for n, alias in (
            ("sales_totals", "s"), ("payment_totals", "p"), ("customer_retention", "r"),
            ("vip_revenue", "v"), ("outcome_rates", "o"), ("channel_mix", "c"),
            ("duration_plan_vs_actual", "d"), ("service_attach_rate", "a"),
            ("upsell_rollup", "u"), ("gift_card_liability", "g")))
        + ", (SELECT count(*) AS reassigned_lines FROM appointment_services "
          "WHERE overridden_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' "
          "AND overridden_at < TIMESTAMPTZ '2025-01-01 00:00:00+00') x"
    )


def dashboard_summary() -> str:
    """The daily summary as the side-by-side join of its block statements."""
    return (
        "SELECT DATE '2024-12-14' AS date, rp.*, ac.*, dm.*, tu.*, gc.*, du.*, ra.* FROM "
        + ", ".join(f"{_block(n)} {alias}" for n, alias in (
            ("revenue_periods", "rp"), ("active_customer_count", "ac"), ("day_metrics", "dm"),
            ("technician_utilization", "tu"), ("gift_card_day", "gc"), ("day_upsell", "du"),
            ("reassignment_count", "ra")))
    )


def _booking_lines() -> str:
    return load("ingest_booking_lines").replace("{validate_bookings}", _body("validate_bookings"))


def _accrued() -> str:
    return load("accrue_commissions").split("\n", 1)[1]


def _payroll(name: str) -> str:
    ctes = _body("_payroll_ctes").replace("{accrued}", _accrued())
    return load(name).replace("{payroll}", ctes).replace("{accrued}", _accrued())


def generate_payroll() -> str:
    """Payroll runs over exported commissions plus those the request log accrues."""
    accrued = load("accrue_commissions").split("\n", 1)[1]
    return load("generate_payroll").replace("{accrued}", accrued)


PAYROLL_QUERIES = ("adjust_payroll", "mark_payslips_paid", "mark_periods_paid", "lock_payroll",
                   "payroll_summary", "payroll_register", "generate_payroll_lines", "payslips")

COMPOSED = {**{n: (lambda n=n: _payroll(n)) for n in PAYROLL_QUERIES},
            "owner_summary": owner_summary, "dashboard_summary": dashboard_summary,
            "commissions_by_appointment": lambda: load("commissions_by_appointment").replace(
                "{accrued}", _accrued()),
            "generate_payroll": generate_payroll,
            "patch_supplies": lambda: _compose("patch_supplies"),
            "list_supplies": lambda: _compose("list_supplies"),
            "top_consumed_supplies": lambda: _compose("top_consumed_supplies"),
            "supply_forecast": lambda: _compose("supply_forecast"),
            "purge_records": lambda: _compose("purge_records").replace("{bill_of_materials}", _body("upsert_service_supplies")),
            "update_month_store": lambda: load("update_month_store").replace(
                "{validate_bookings}", _body("validate_bookings")).replace(
                "{apply_lifecycle_events}", _body("apply_lifecycle_events")),
            "ingest_booking_lines": lambda: _booking_lines(),
            "ingest_bookings": lambda: load("ingest_bookings").replace(
                "{validate_bookings}", _body("validate_bookings")).replace(
                "{ingest_booking_lines}", "\n".join(
                    line for line in _booking_lines().splitlines() if not line.startswith("--")))}


def statement(name: str) -> str:
    """The reference statement of a query, composed where it builds on other statements."""
    return COMPOSED[name]() if name in COMPOSED else load(name)


def all_statements() -> dict[str, str]:
    return {n: statement(n) for n in sorted(set(names()) | set(COMPOSED))}


def audit_constraints() -> str:
    """Rows breaking the declared rules, as one UNION of plain checks per rule."""
    from parlor.operators.maintenance import FOREIGN_KEYS, UNIQUE
    from parlor.sources.schemas import EXPORTED, NOT_NULL

    def row_id(table: str) -> str:
        return "CAST(request_id AS VARCHAR)" if table == "api_requests" else "id"

    parts = []
    for table in EXPORTED:
        if table != "api_requests":
            parts.append(f"SELECT '{table}' AS table_name, 'PRIMARY_KEY' AS rule, id AS row_id "
                         f"FROM {table} GROUP BY id HAVING count(*) > 1")
        for column in NOT_NULL[table]:
            parts.append(f"SELECT '{table}', 'NOT_NULL:{column}', {row_id(table)} FROM {table} "
                         f"WHERE {column} IS NULL")
    for table, column in UNIQUE:
        parts.append(f"SELECT '{table}', 'UNIQUE:{column}', id FROM {table} WHERE {column} IN "
                     f"(SELECT {column} FROM {table} GROUP BY {column} HAVING count(*) > 1)")
    for table, column, ref in FOREIGN_KEYS:
        parts.append(f"SELECT '{table}', 'FOREIGN_KEY:{column}', id FROM {table} t "
                     f"WHERE t.{column} IS NOT NULL AND NOT EXISTS "
                     f"(SELECT 1 FROM {ref} r WHERE r.id = t.{column})")
    parts.append("SELECT 'payroll_periods', 'CHECK:end_date', id FROM payroll_periods "
                 "WHERE end_date < start_date")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


COMPOSED["audit_constraints"] = audit_constraints
