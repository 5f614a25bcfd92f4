"""Strict text-to-value conversions, all as built-in column expressions.

Each function returns NULL for text that does not convert instead of raising,
so callers can tell a failed conversion (text present, value NULL) from a
missing value (text NULL) and set the line aside.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BIGINT_PATTERN = r"^[+-]?[0-9]+$"
DOUBLE_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TIMESTAMP_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_bigint(text: Column | str) -> Column:
    """Optional sign and digits to bigint; NULL when the text does not convert."""
    t = _col(text)
    return F.when(t.rlike(BIGINT_PATTERN), t.try_cast("bigint"))


def parse_double(text: Column | str) -> Column:
    """Decimal or exponent notation, or exactly 'NaN', to double; NULL for a
    number beyond the range of doubles."""
    t = _col(text)
    value = t.try_cast("double")
    return F.when((t.rlike(DOUBLE_PATTERN) & (F.abs(value) < float("inf"))) | (t == F.lit("NaN")), value)


def parse_timestamp_ntz(text: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' to a zoneless timestamp; NULL for any other text.

    The fields are taken apart by pattern and rebuilt with
    ``try_make_timestamp_ntz``, so impossible dates give NULL and the session
    time zone plays no part.
    """
    t = _col(text)
    parts = [F.regexp_extract(t, TIMESTAMP_PATTERN, i).cast("int") for i in range(1, 7)]
    return F.when(
        t.rlike(TIMESTAMP_PATTERN),
        F.try_make_timestamp_ntz(*parts),
    )


def format_timestamp(ts: Column | str) -> Column:
    """A zoneless timestamp as 'yyyy-MM-dd HH:mm:ss' text (NULL stays NULL).

    A cast writes the fields as they are; ``date_format`` would move them
    through the session time zone."""
    return F.substring(_col(ts).cast("string"), 1, 19)


def as_utc_instant(ts_ntz: Column | str) -> Column:
    """Read a zoneless time as a UTC instant, for APIs that need a zoned timestamp
    (watermarks and event-time windows), independent of the session time zone."""
    c = _col(ts_ntz)
    seconds = F.extract(F.lit("SECOND"), c)  # with microseconds
    return F.make_timestamp(F.year(c), F.month(c), F.day(c), F.hour(c), F.minute(c), seconds, F.lit("UTC"))


def epoch_seconds(ts_ntz: Column | str) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a zoneless time, whatever the session time zone."""
    return F.unix_seconds(as_utc_instant(ts_ntz))


def epoch_micros(ts_ntz: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a zoneless time, whatever the session time zone."""
    return F.unix_micros(as_utc_instant(ts_ntz))



def start_of_hour(ts_ntz: Column | str) -> Column:
    """A zoneless time cut to its hour, whatever the session time zone."""
    c = _col(ts_ntz)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.day(c), F.hour(c), F.lit(0), F.lit(0))
