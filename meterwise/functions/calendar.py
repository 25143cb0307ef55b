"""Local calendar arithmetic on UTC instants.

A "day" is a calendar day in the supply zone (Europe/London by default). It has
48 half-hours, 46 on the spring clock change and 50 on the autumn one. All
functions assume the session renders timestamps in UTC (see ``session.prepare``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LONDON = "Europe/London"
SLOT_SECONDS = 1800


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_date(ts: Column | str, tz: str = LONDON) -> Column:
    """Calendar date of an instant in zone ``tz``."""
    return F.to_date(F.from_utc_timestamp(_col(ts), tz))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(_col(ts))


def local_midnight(d: Column | str, tz: str = LONDON) -> Column:
    """The instant at which local day ``d`` starts."""
    return F.to_utc_timestamp(F.to_timestamp(_col(d)), tz)


def local_noon(d: Column | str, tz: str = LONDON) -> Column:
    """The instant of 12:00 local time on day ``d``."""
    return F.to_utc_timestamp(F.to_timestamp(_col(d)) + F.expr("INTERVAL 12 HOURS"), tz)


def utc_midnight(ts: Column | str) -> Column:
    """Midnight UTC of the UTC date of an instant."""
    return F.date_trunc("day", _col(ts))


def expected_slots(d: Column | str, tz: str = LONDON, slot_seconds: int = SLOT_SECONDS) -> Column:
    """Number of half-hours in local day ``d`` (46, 48 or 50 in Europe/London)."""
    start = F.unix_seconds(local_midnight(_col(d), tz))
    end = F.unix_seconds(local_midnight(F.date_add(_col(d), 1), tz))
    return ((end - start) / F.lit(slot_seconds)).cast("int")


def day_of(ts: Column | str, basis: str = "local", tz: str = LONDON) -> Column:
    """Day of an instant by ``basis``: ``'local'`` calendar day or ``'utc'`` date."""
    if basis == "local":
        return local_date(ts, tz)
    if basis == "utc":
        return utc_date(ts)
    raise ValueError(f"day basis must be 'local' or 'utc', not {basis!r}")


def slots_in_day(d: Column | str, basis: str = "local", tz: str = LONDON) -> Column:
    """Half-hours in a day of the given basis (a UTC day always has 48)."""
    if basis == "utc":
        return F.lit(48)
    return expected_slots(d, tz)


def iso_yearweek(d: Column | str) -> Column:
    """ISO year x 100 + ISO week number of a date (e.g. 202653)."""
    return F.extract(F.lit("YEAROFWEEK"), _col(d)) * 100 + F.weekofyear(_col(d))


def week_monday(d: Column | str) -> Column:
    """The Monday of the ISO week holding date ``d``."""
    return F.to_date(F.date_trunc("week", _col(d)))
