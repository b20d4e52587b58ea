"""Column expressions shared by the operators: activity rules, money and rounding.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Visit statuses that make a visit inactive for revenue reports.
INACTIVE_VISIT_STATUSES = ("CANCELED", "NO_SHOW")
# Roles that count as bookable technicians for utilization.
UTILIZATION_ROLES = ("OWNER", "MANAGER", "TECHNICIAN")
# Roles a staff member may hold.
STAFF_ROLES = ("OWNER", "MANAGER", "RECEPTIONIST", "TECHNICIAN", "STAFF")
# Visit statuses in which lines may still be added.
OPEN_VISIT_STATUSES = ("SCHEDULED", "CHECKED_IN", "SERVING")

SUM = "decimal(18,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def active_visit(status: str | Column = "status") -> Column:
    """Active visit: status (null read as empty) is neither CANCELED nor NO_SHOW; case matters."""
    return ~F.coalesce(col(status), F.lit("")).isin(*INACTIVE_VISIT_STATUSES)


def active_line(status: str | Column = "status") -> Column:
    """Active line: status (null read as empty) is not exactly CANCELED."""
    return F.coalesce(col(status), F.lit("")) != F.lit("CANCELED")


def live_line(status: str | Column = "status") -> Column:
    """Lines that count toward stored visit totals: non-null and not CANCELED."""
    return col(status).isNotNull() & (col(status) != F.lit("CANCELED"))


def is_true(c: str | Column) -> Column:
    """Null-safe boolean: null reads as false."""
    return F.coalesce(col(c), F.lit(False))


def money_sum(c: str | Column, dtype: str = SUM) -> Column:
    """Exact decimal sum, 0 when there is nothing to add."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast(dtype)


def money_sum_if(cond: Column, c: str | Column, dtype: str = SUM) -> Column:
    return F.coalesce(F.sum(F.when(cond, col(c))), F.lit(0)).cast(dtype)


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def div_half_up(num: Column, den: Column) -> Column:
    """Integer quotient num / den rounded half away from zero; null when den is 0."""
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    q = F.floor((F.abs(n) * F.lit(2) + F.abs(d)) / (F.abs(d) * F.lit(2)))
    return F.when(d == 0, F.lit(None)).otherwise(sign * q)


def ratio_half_up(num: Column, den: Column, scale: int = 2, factor: int = 1,
                  dtype: str = "decimal(10,2)") -> Column:
    """Round(factor * num / den, scale) half up, computed exactly on integers; 0 when den is 0.

    `num` and `den` are counts or integer-valued amounts.
    """
    mult = factor * (10 ** scale)
    q = div_half_up(num.cast("decimal(38,0)") * F.lit(mult), den)
    value = (q.cast("decimal(38,0)") / F.lit(10 ** scale)).cast(dtype)
    return F.when(den.isNull() | (den == 0), F.lit(0).cast(dtype)).otherwise(value)


def cents(c: str | Column) -> Column:
    """A two-decimal amount as an exact long number of cents."""
    return (col(c) * F.lit(100)).cast("long")


def to_money(c: str | Column) -> Column:
    """An amount in cents precision; null where it is too large for a money column."""
    return F.round(col(c), 2).try_cast("decimal(12,2)")


def to_whole(c: str | Column) -> Column:
    """A whole number; null where it is too large for an int column."""
    return col(c).try_cast("int")


def overflows(*pairs: tuple[Column, Column]) -> Column:
    """Whether any given value (first of a pair) has no stored form (second)."""
    return reduce(or_, [given.isNotNull() & stored.isNull() for given, stored in pairs])


MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def day_start(d: dt.date) -> Column:
    """Start of a UTC calendar day as a timestamp, whatever the session time zone."""
    epoch_days = (d - dt.date(1970, 1, 1)).days
    return F.timestamp_micros(F.lit(epoch_days * MICROS_PER_DAY))


def utc_date(c: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(c)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(c: str | Column) -> Column:
    """UTC hour (0-23) of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(col(c))
    return F.floor(F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def ts_on_dates(c: str | Column, lo: dt.date, hi: dt.date) -> Column:
    """The timestamp's UTC calendar date lies in lo..hi (inclusive).

    Written as a half-open timestamp range so that Parquet can skip row groups.
    """
    return (col(c) >= day_start(lo)) & (col(c) < day_start(hi + dt.timedelta(days=1)))


def date_in(c: str | Column, lo: dt.date, hi: dt.date) -> Column:
    return (col(c) >= F.lit(lo)) & (col(c) <= F.lit(hi))


def staff_display_name(snapshot: str | Column, first: str | Column, last: str | Column) -> Column:
    """Snapshot name when present, else the staff row's first and last name, '' without one."""
    return F.coalesce(col(snapshot), F.concat_ws(" ", col(first), col(last)))


# White space that JavaScript's trim removes, as a Java regex class.
_WS = "[\\s\\u00A0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000\\uFEFF]"


def js_trim(c: str | Column) -> Column:
    """Trim all leading and trailing white space, not only ASCII spaces."""
    return F.regexp_replace(col(c), "^" + _WS + "+|" + _WS + "+$", "")


def blank_to_null(c: Column) -> Column:
    """Trimmed text, empty becoming null."""
    t = js_trim(c)
    return F.when(t == F.lit(""), F.lit(None).cast("string")).otherwise(t)


def is_empty(c: Column) -> Column:
    """Null or the empty text; white space is a value."""
    return c.isNull() | (c == F.lit(""))


def is_blank(c: Column) -> Column:
    """Null or empty after trimming white space."""
    return c.isNull() | (js_trim(c) == F.lit(""))
