"""Date and time expressions on zone-free timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _minutes(span: Column) -> Column:
    """Whole minutes of an interval; its parts all have its sign.  No time zone is involved."""
    days, hours, minutes = (F.date_part(F.lit(part), span).cast("long") for part in ("DAY", "HOUR", "MINUTE"))
    return days * 1440 + hours * 60 + minutes


def minutes_between(start: Column, end: Column) -> Column:
    """``end - start`` in (fractional) minutes, exact to the microsecond."""
    span = end - start
    return _minutes(span).cast("double") + F.date_part(F.lit("SECOND"), span).cast("double") / F.lit(60.0)


def whole_minutes_between(start: Column, end: Column) -> Column:
    """``end - start`` in whole minutes, truncated toward zero."""
    return _minutes(end - start)


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(ts), "month")


def parse_day_month_year(col: Column) -> Column:
    """A ``dd/MM/yyyy`` text as a date; null unless it names a real calendar day."""
    shaped = col.rlike(r"^\d{2}/\d{2}/\d{4}\z")
    return F.when(shaped, F.try_to_date(col, "dd/MM/yyyy"))


def run_stamp(ts: Column) -> Column:
    """The 14-digit ``yyyyMMddHHmmss`` stamp of a timestamp."""
    return F.regexp_replace(F.substring(ts.cast("string"), 1, 19), "[^0-9]", "")
