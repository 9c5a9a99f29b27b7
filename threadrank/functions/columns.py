"""Column expressions shared by every job: wire fields, times, ages, scores.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Microseconds in one scoring day (24 hours).
DAY_MICROS = 86_400_000_000

# Points a new element is worth, and the number of days it keeps scoring.
INITIAL_SCORE = 10
HORIZON_DAYS = 10

# Field separator of the wire layouts, as a regex (a bare "|" would split
# between every character), and the element separator of thread snapshots.
PIPE = "[|]"
SNAPSHOT_SEP = ">>"

# Event times on the wire: the first 23 characters, offset ignored.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}"
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"

# Snapshot times: 1 to 6 fraction digits and a literal +0000 suffix.
SNAPSHOT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}\+0000$"
SNAPSHOT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Change times in the published leaderboard log.
CHANGE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# A base-10 integer, optionally signed.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def absent_parent(c: Column | str) -> Column:
    """A parent pointer with ``-1`` read as absent (null)."""
    c = col_of(c)
    return F.when(c != F.lit(-1), c)


def strip_line_ends(c: Column | str) -> Column:
    """Remove carriage returns and newlines from both ends of a wire line."""
    return F.regexp_replace(col_of(c), r"^[\r\n]+|[\r\n]+$", "")


def strip_trailing_line_ends(c: Column | str) -> Column:
    """Remove carriage returns and newlines from the end of a message."""
    return F.regexp_replace(col_of(c), r"[\r\n]+$", "")


def split_fields(c: Column | str) -> Column:
    """Split a wire line on ``|``; trailing empty fields are kept."""
    return F.split(col_of(c), PIPE, -1)


def field(parts: Column, index: int) -> Column:
    """0-based field of a split line, null when the line is too short."""
    return F.get(parts, F.lit(index))


def parse_id(c: Column | str) -> Column:
    """A base-10 BIGINT id, or null when the text is not one."""
    c = col_of(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def parse_parent(c: Column | str) -> Column:
    """A parent pointer: empty or ``-1`` is absent; otherwise an id as in :func:`parse_id`."""
    c = col_of(c)
    return F.when((c == F.lit("")) | (parse_id(c) == F.lit(-1)), F.lit(None).cast("bigint")).otherwise(parse_id(c))


def parent_is_valid(c: Column | str) -> Column:
    """True when a parent field is empty, ``-1`` or a valid id."""
    c = col_of(c)
    return (c == F.lit("")) | parse_id(c).isNotNull()


def parse_event_time(c: Column | str) -> Column:
    """Event time from its first 23 characters, read as UTC; any offset is dropped."""
    head = F.substring(col_of(c), 1, 23)
    return F.when(head.rlike(EVENT_TIME_PATTERN), F.try_to_timestamp(head, F.lit(EVENT_TIME_FORMAT)))


def parse_snapshot_time(c: Column | str) -> Column:
    """A snapshot time, which must carry 1 to 6 fraction digits and end in ``+0000``."""
    c = col_of(c)
    body = F.regexp_replace(c, r"\+0000$", "")
    return F.when(c.rlike(SNAPSHOT_TIME_PATTERN), F.try_to_timestamp(body, F.lit(SNAPSHOT_TIME_FORMAT)))


def micros(c: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp."""
    return F.unix_micros(col_of(c))


def age_days(clock: Column | str, ts: Column | str) -> Column:
    """Whole 24-hour periods from ``ts`` to ``clock``, rounded down (negative in the future)."""
    return floor_div(micros(clock) - micros(ts), DAY_MICROS)


def floor_div(a: Column, b: int) -> Column:
    """Integer division rounded towards minus infinity."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("bigint")


def linear_score(age: Column, initial: int = INITIAL_SCORE) -> Column:
    """``initial - age``, unbounded both ways."""
    return (F.lit(initial) - age).cast("bigint")


def clamped_score(age: Column, initial: int = INITIAL_SCORE) -> Column:
    """``initial - age`` clamped to ``[0, initial]``."""
    return F.greatest(F.lit(0), F.least(F.lit(initial), F.lit(initial) - age)).cast("bigint")


def format_change_time(ts: Column | str) -> Column:
    """A change time as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC."""
    return F.date_format(col_of(ts), CHANGE_TIME_FORMAT)
