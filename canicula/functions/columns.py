"""Scalar column expressions: missing-value codes, calendars, labels, times.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values at or above this are missing-value codes; the array store's fill
# value is 9.969209968386869e36.
FILL_VALUE_FLOOR = 1e30
CUBE_FILL_VALUE = 9.969209968386869e36

# Days before each month on the 365-day (no-leap) model calendar, January first.
NOLEAP_DAYS_BEFORE_MONTH = [0, 31, 59, 90, 120, 151, 181, 212, 243, 273, 304, 334]


def clean_value(col: Column | str) -> Column:
    """NaN and fill values become NULL; everything else passes unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c) | (c >= F.lit(FILL_VALUE_FLOOR)), F.lit(None).cast("double")) \
        .otherwise(c.cast("double"))


def percentile_of(values: Column | str, p: float) -> Column:
    """The exact percentile of an array without nulls, interpolated linearly at ``(n - 1) p``."""
    ordered, at = F.sort_array(values), (F.size(values) - 1) * F.lit(float(p))
    low, high = F.get(ordered, F.floor(at).cast("int")), F.get(ordered, F.ceil(at).cast("int"))
    return F.when(low == high, low).otherwise((F.ceil(at) - at) * low + (at - F.floor(at)) * high)


def day_number(date_col: Column | str, calendar: str = "gregorian") -> Column:
    """A day counter in which consecutive days differ by exactly 1.

    ``gregorian`` counts real calendar days, so 28 February and 1 March of a
    leap year are two days apart.  ``noleap`` counts days of a 365-day year,
    so those two dates are adjacent in every year.
    """
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    if calendar == "gregorian":
        return F.unix_date(d)
    if calendar == "noleap":
        before = F.array(*[F.lit(n) for n in NOLEAP_DAYS_BEFORE_MONTH])
        return (F.year(d) * 365 + F.element_at(before, F.month(d)) + F.dayofmonth(d)).cast("int")
    raise ValueError(f"unknown calendar {calendar!r}; use 'gregorian' or 'noleap'")


def noleap_day_to_timestamp(days: Column, start_year: int = 2006) -> Column:
    """Days since 1 January of ``start_year`` on the 365-day calendar, as a
    midnight timestamp of the same month and day."""
    d = F.floor(days).cast("int")
    year = F.lit(int(start_year)) + F.floor(d / 365).cast("int")
    doy0 = d - F.floor(d / 365).cast("int") * 365
    before = F.array(*[F.lit(b) for b in NOLEAP_DAYS_BEFORE_MONTH])
    month = F.size(F.filter(before, lambda b: b <= doy0))
    day = doy0 - F.element_at(before, month) + 1
    return F.make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))


def percentile_label(p: float | str | Decimal) -> int:
    """Whole-number label of a probability: 0.98 -> 98, 0.29 -> 29 (never 28).

    Rounds half up in exact decimal arithmetic, so float noise such as
    0.9500000000000001 still gives 95.
    """
    d = Decimal(str(p)) * 100
    return int(d.quantize(Decimal(1), rounding=ROUND_HALF_UP))


def tidy_probability(p: float | str | Decimal) -> float:
    """A probability as written, with float noise removed (2 decimals kept
    unless more are given): 0.9500000000000001 -> 0.95."""
    d = Decimal(str(p))
    rounded = d.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP).normalize()
    return float(rounded)


def period_label(start_year: int, start_month: int, end_year: int, end_month: int) -> str:
    """Label of a year-and-month period, not zero-padded: ``2006-1-2015-12``."""
    return f"{int(start_year)}-{int(start_month)}-{int(end_year)}-{int(end_month)}"


def zoneless(moment: _dt.datetime) -> Column:
    """A literal without time zone.  A plain literal of a ``datetime`` would be
    read in the zone of the host that builds the plan."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def year_start(year: int) -> Column:
    return zoneless(_dt.datetime(int(year), 1, 1))


def in_period(time_col: Column | str, start_year: int | None = None, end_year: int | None = None,
              start_month: int = 1, end_month: int = 12) -> Column:
    """Rows whose time falls in the years and, within every year, the months.

    The year range is written as a half-open time range so that Parquet can
    skip row groups.  A start month after the end month is a season that
    wraps the year end (12 to 2 is December, January and February).
    """
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    cond = F.lit(True)
    if start_year is not None:
        cond = cond & (t >= year_start(start_year))
    if end_year is not None:
        cond = cond & (t < year_start(int(end_year) + 1))
    sm, em = int(start_month), int(end_month)
    if (sm, em) != (1, 12):
        m = F.month(t)
        cond = cond & ((m >= sm) & (m <= em) if sm <= em else (m >= sm) | (m <= em))
    return cond


def parse_time_text(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS``; empty or impossible dates give NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
