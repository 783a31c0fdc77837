"""Posting-day expressions.

Posts carry their posting time as the text the source wrote, for example
``2022-09-12T08:00:00+05:30``.  Two day keys are derived from it:

* ``post_day``: the calendar date written in the text, offset ignored.  This is
  the day a reader of the post sees, and the key of the busiest-days reports.
* ``post_day_utc``: the UTC calendar date of the instant the text denotes,
  which moves posts written near midnight to the neighbouring day.

Both are null -- never an error -- when the text is null, empty, in another
format, or names an impossible date or time (month 13, 31 September, 25:00).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time as sources write it: yyyy-mm-dd, 'T' or a space, hh:mm,
# optional seconds and fraction, optional 'Z' or +hh:mm / -hh:mm offset.
# Hours, minutes, seconds and offsets are range-checked here; the calendar
# date itself is checked by a strict parse.
ISO_DATETIME = (
    r"^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?"
    r"(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?\z"
)
_DATE = r"^\d{4}-\d{2}-\d{2}\z"
_OFFSET = r"([+-])(\d\d):(\d\d)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_post_date(c: Column | str) -> Column:
    """True when the text is a well-formed ISO-8601 date-time naming a real
    date and time; false otherwise (null text included)."""
    c = _col(c)
    return F.coalesce(post_day(c).isNotNull(), F.lit(False))


def post_day(c: Column | str) -> Column:
    """The calendar date written at the start of a valid date-time text."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATETIME), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def written_day(c: Column | str) -> Column:
    """``post_day`` that also takes a date without a time."""
    c = _col(c)
    return F.coalesce(post_day(c), F.when(c.rlike(_DATE), F.try_to_date(c, "yyyy-MM-dd")))


def post_instant(c: Column | str) -> Column:
    """The instant a valid date-time text denotes; text without a zone is UTC."""
    c = _col(c)
    clock = F.concat(F.substring(c, 1, 10), F.lit("T"), F.substring(c, 12, 5), F.lit(":"))
    seconds = F.coalesce(F.nullif(F.regexp_extract(c, r"^.{16}:(\d\d(\.\d{1,6})?)", 1), F.lit("")), F.lit("00"))
    local = F.try_to_timestamp(F.concat(clock, seconds, F.lit("Z")))
    # Time zones stop at 18 hours, valid offsets do not: subtract them as numbers.
    part = lambda k: F.coalesce(F.nullif(F.regexp_extract(c, _OFFSET, k), F.lit("")), F.lit("0")).cast("int")
    minutes = part(2) * 60 + part(3)
    minutes = F.when(F.regexp_extract(c, _OFFSET, 1) == "-", -minutes).otherwise(minutes)
    return F.when(post_day(c).isNotNull(), local - F.make_dt_interval(mins=minutes))


def post_day_utc(c: Column | str) -> Column:
    """The UTC calendar date of the instant, independent of the session zone."""
    seconds = F.unix_seconds(post_instant(c))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def post_day_utc_label(c: Column | str) -> Column:
    """``post_day_utc`` as 'yyyy-MM-dd' text, the label the notebook printed."""
    return F.date_format(post_day_utc(c), "yyyy-MM-dd")


# The same rules in DuckDB SQL, for checking reports against an independent
# engine.  ``{c}`` is the date text column.
POST_DAY_EXPR_SQL = (
    "(CASE WHEN regexp_full_match({c}, '" + ISO_DATETIME[1:-2] + "') "
    "THEN CAST(try_strptime(substr({c}, 1, 10), '%Y-%m-%d') AS DATE) END)"
)
