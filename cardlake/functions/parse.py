"""Typing of landed text fields.

Landed files carry every field as text. These column expressions turn the
two typed fields into values once, at the point of use, and stay inside
whole-stage code generation (no Python UDF).

* ``amount(col)`` -- ``txn_amount`` as DECIMAL(12,2): surrounding spaces are
  ignored, extra decimal places are rounded half-up, anything that is not a
  plain signed decimal number (``x``, ``NaN``, ``12,345.67``, ``1e5``) or that
  does not fit becomes NULL.
* ``event_ts(col)`` -- ``txn_datetime`` as a UTC timestamp. Accepted layouts
  are ``yyyy-MM-dd HH:mm:ss``, the same with a ``T`` separator, and a bare
  date (midnight). Other layouts and impossible dates become NULL.

All date parts are taken from the text, so results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A plain signed decimal number: digits with an optional fraction, no
# exponent, separators or currency symbols.
PLAIN_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"

# The accepted event-time layouts, with the parts captured as groups.
EVENT_TIME = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9]))?\z"
)

AMOUNT_TYPE = "decimal(12,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount(c: str | Column = "txn_amount", precision: int = 12, scale: int = 2) -> Column:
    """Landed amount text as DECIMAL(precision, scale), NULL when malformed."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(f"decimal({precision},{scale})"))


def cents(c: str | Column = "txn_amount") -> Column:
    """The amount as a BIGINT number of hundredths, for exact aggregation."""
    return (amount(c) * 100).cast("bigint")


CENTS = "_cents"


def amount_of(df: DataFrame, c: str = "txn_amount") -> Column:
    """The amount of ``df`` as DECIMAL(12,2): used as is when the column is
    already a decimal (typed or curated tables), parsed from text otherwise."""
    if isinstance(df.schema[c].dataType, DecimalType):
        return F.col(c).cast(AMOUNT_TYPE)
    return amount(c)


def cents_of(df: DataFrame, c: str = "txn_amount") -> Column:
    """The amount of ``df`` in hundredths (BIGINT), typed or landed."""
    return (amount_of(df, c) * 100).cast("bigint")


def with_cents(df: DataFrame, c: str = "txn_amount") -> DataFrame:
    """``df`` with the amount in hundredths as column ``_cents``, parsed once per row."""
    return df.withColumn(CENTS, cents_of(df, c))


# Character positions of the date-time parts in ``yyyy-MM-dd HH:mm:ss``.
_PARTS = [(1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)]


def _part(t: Column, index: int) -> Column:
    pos, length = _PARTS[index]
    return F.substring(t, pos, length).try_cast("int")


def event_ts(c: str | Column = "txn_datetime") -> Column:
    """Landed event-time text as a UTC TIMESTAMP, NULL when not parseable.

    One regular-expression match checks the layout; the parts are then
    fixed-position substrings, and ``try_make_timestamp`` rejects
    impossible dates.
    """
    t = F.trim(_col(c))
    hms = [F.coalesce(_part(t, i), F.lit(0)) for i in (3, 4, 5)]
    ts = F.try_make_timestamp(_part(t, 0), _part(t, 1), _part(t, 2), *hms, timezone=F.lit("UTC"))
    return F.when(t.rlike(EVENT_TIME), ts)


def event_date(c: str | Column = "txn_datetime") -> Column:
    """Calendar date of ``event_ts`` (UTC), NULL when the time is NULL."""
    t = F.trim(_col(c))
    return F.when(event_ts(c).isNotNull(), F.substring(t, 1, 10).try_cast("date"))


def event_hour(c: str | Column = "txn_datetime") -> Column:
    """Hour of day (0-23) of ``event_ts``; a bare date is hour 0."""
    t = F.trim(_col(c))
    return F.when(event_ts(c).isNotNull(), F.coalesce(_part(t, 3), F.lit(0)))


def event_month(c: str | Column = "txn_datetime") -> Column:
    """First day of the calendar month of ``event_ts``, as DATE."""
    return F.trunc(event_date(c), "month")


def hour_start(ts: Column) -> Column:
    """``ts`` truncated to the whole UTC hour, whatever the session time zone."""
    hour_us = 3_600_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour_us) * hour_us)
