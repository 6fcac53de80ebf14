"""Date parsing and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lablake.functions._util import as_col

# day/month/year with one or two digit day and month and a four digit year,
# nothing around it.  The pattern gate keeps Spark's parser from accepting
# anything looser; the parser then rejects impossible dates like 31/02.
DMY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def parse_dmy_date(c) -> Column:
    """Parse d/m/yyyy text into a date; NULL for '' and for anything invalid."""
    c = as_col(c)
    return F.when(c.rlike(DMY_SHAPE), F.try_to_date(c, "d/M/yyyy"))


def days_between(later, earlier) -> Column:
    """later - earlier in whole days (negative when later is earlier)."""
    return F.datediff(as_col(later), as_col(earlier))


def week_start(c) -> Column:
    """The Monday on or before a date."""
    c = as_col(c)
    # dayofweek: Sunday=1 .. Saturday=7; shift so Monday is 0.
    return F.date_sub(c, F.pmod(F.dayofweek(c) + 5, F.lit(7)))


def utc_day(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    ts = as_col(ts)
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
