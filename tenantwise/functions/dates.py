"""Date parsing and dashboard-period rules.

Uploaded dates arrive as text: ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``, and
sometimes junk (``''``, ``N/A``, ``2026-02-30``).  Every parser here is strict
and lenient at once: a well-formed value parses, anything else becomes NULL
instead of failing the job.  Timestamps carry no time zone
(``timestamp_ntz``), so results never depend on the session time zone.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd with or without HH:mm:ss; years of more than four digits have a sign
DATE_SHAPE = r"\A(?!-0000)(-?[0-9]{4}|[+-][0-9]{5,6})-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

# Default "now" of every dashboard query: results must not drift with the clock.
DEFAULT_AS_OF = dt.datetime(2026, 7, 1, 0, 0, 0)

# Dashboard periods: name -> (amount, unit).  Unknown names mean last_3_months.
PERIODS = {
    "last_7_days": (7, "days"),
    "last_30_days": (30, "days"),
    "last_3_months": (3, "months"),
    "last_6_months": (6, "months"),
    "all_time": (100, "years"),
}
DEFAULT_PERIOD = "last_3_months"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c) -> Column:
    """Text -> timestamp_ntz; a bare date means midnight; anything else NULL.

    A cast costs a fraction of reading text by a datetime pattern, which also
    throws and catches an error for each text that doesn't match.  It accepts
    more spellings, so the shape is checked first.
    """
    s = _col(c)
    return F.when(s.rlike(DATE_SHAPE), s.try_cast("timestamp_ntz"))


def parse_date(c) -> Column:
    """Text -> date, accepting a date or a full timestamp; anything else NULL."""
    return F.to_date(parse_timestamp(c))


def date_id(c) -> Column:
    """Date or timestamp -> integer yyyymmdd key (NULL stays NULL)."""
    d = F.to_date(_col(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_start(c) -> Column:
    """First day of the calendar month of a date or timestamp."""
    return F.trunc(F.to_date(_col(c)), "month")


def month_label(c) -> Column:
    """English 'MMM yyyy' label ('Mar 2026') of a date."""
    return F.date_format(_col(c), "MMM yyyy")


def year_month(c) -> Column:
    """'yyyy-MM' label of a date or timestamp."""
    return F.date_format(_col(c), "yyyy-MM")


def to_as_of(as_of) -> dt.datetime:
    """Accept a datetime, a date or text; default is DEFAULT_AS_OF."""
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, dt.datetime):
        return as_of
    if isinstance(as_of, dt.date):
        return dt.datetime(as_of.year, as_of.month, as_of.day)
    text = str(as_of).strip()
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            pass
    raise ValueError(f"as_of must be 'yyyy-MM-dd[ HH:mm:ss]', got {as_of!r}")


def _minus_months(t: dt.datetime, months: int) -> dt.datetime:
    """Calendar-month subtraction that clamps to the month's last day."""
    index = t.year * 12 + (t.month - 1) - months
    year, month = divmod(index, 12)
    month += 1
    day = min(t.day, calendar.monthrange(year, month)[1])
    return t.replace(year=year, month=month, day=day)


def period_cutoff(period: str | None, as_of=None) -> dt.datetime:
    """as_of minus the period's interval (unknown periods: three months)."""
    t = to_as_of(as_of)
    amount, unit = PERIODS.get(period or DEFAULT_PERIOD, PERIODS[DEFAULT_PERIOD])
    if unit == "days":
        return t - dt.timedelta(days=amount)
    if unit == "months":
        return _minus_months(t, amount)
    return _minus_months(t, 12 * amount)


def first_included_day(period: str | None, as_of=None) -> dt.date:
    """First calendar day a period keeps.

    A row's day, taken at midnight, must be >= as_of minus the period, so the
    boundary day counts only when the cutoff falls exactly on midnight.
    """
    cutoff = period_cutoff(period, as_of)
    day = cutoff.date()
    if cutoff.time() != dt.time(0, 0):
        day += dt.timedelta(days=1)
    return day


def ntz_lit(t: dt.datetime | dt.date) -> Column:
    """A timestamp_ntz literal; built from text so no time zone is involved."""
    if not isinstance(t, dt.datetime):
        t = dt.datetime(t.year, t.month, t.day)
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def in_period_ts(c, period: str | None, as_of=None) -> Column:
    """A timestamp_ntz column lies in the period; NULL drops out.

    Comparing the bare column with a literal keeps the predicate pushable to
    the scan of a written warehouse table.
    """
    return _col(c) >= ntz_lit(first_included_day(period, as_of))


def in_period_date(c, period: str | None, as_of=None) -> Column:
    """A date column lies in the period; NULL drops out."""
    return _col(c) >= F.lit(first_included_day(period, as_of))


def as_of_lit(as_of=None) -> Column:
    return ntz_lit(to_as_of(as_of))
