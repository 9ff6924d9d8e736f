"""UTC parsing and Madrid wall-clock display of feed times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one layout the feeds promise: date, 'T' or a space, time, optional
# fraction, optional 'Z' or numeric offset.
UTC_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
_OFFSET_SUFFIX = r"(Z|[+-]\d{2}:\d{2})\z"

DISPLAY_ZONE = "Europe/Madrid"
# Zone labels by the zone's offset from UTC in minutes.
ZONE_LABELS = {60: "CET", 120: "CEST"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc(c: Column | str) -> Column:
    """Parse one text to a UTC instant, row by row; failures give null.

    Text without an offset is UTC: an explicit ``Z`` is appended so the session
    time zone never changes the result. Impossible dates and times are null.
    """
    c = _col(c)
    with_zone = F.when(c.rlike(_OFFSET_SUFFIX), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(UTC_TEXT_PATTERN), F.try_to_timestamp(with_zone))


def wall_clock(zone: str, ts: Column) -> Column:
    """What clocks in ``zone`` show at an instant, without a zone."""
    # With no source zone, convert_timezone reads ts in the session zone, the
    # same zone its wall-clock form is taken in, so the result is session-neutral.
    return F.convert_timezone(None, F.lit(zone), ts)


def local_display(ts: Column, zone: str = DISPLAY_ZONE,
                  labels: dict[int, str] | None = None) -> Column:
    """An instant as ``dd MMM yyyy, HH:mm (LABEL)`` wall-clock text in ``zone``.

    The label comes from the zone's offset at that instant, so the two 02:30s of
    the night the clocks go back are told apart. Offsets without a label show
    as ``UTC+N``.
    """
    labels = ZONE_LABELS if labels is None else labels
    local = wall_clock(zone, ts)
    offset = F.timestamp_diff("MINUTE", wall_clock("UTC", ts), local)
    label = F.concat(F.lit("UTC"), F.format_string("%+d", (offset / 60).cast("int")))
    for minutes, name in sorted(labels.items()):
        label = F.when(offset == minutes, F.lit(name)).otherwise(label)
    return F.concat(F.date_format(local, "dd MMM yyyy, HH:mm"), F.lit(" ("), label, F.lit(")"))


def format_local_time(c: Column | str, zone: str = DISPLAY_ZONE) -> Column:
    """Feed time text -> display text; null gives ``N/A``, junk is returned as given."""
    c = _col(c)
    return F.when(c.isNull(), F.lit("N/A")).otherwise(
        F.coalesce(local_display(parse_utc(c), zone), c))


# Start-date phrases that mean "as soon as possible" (compared lower-cased and trimmed).
IMMEDIATE_PHRASES = ["incorporación inmediata"]


def parse_start_date(c: Column | str) -> Column:
    """An offer's start text as a date: ``YYYY-MM-DD`` or ``DD/MM/YYYY``; else null.

    Each row is parsed on its own and impossible dates are null.
    """
    c = _col(c)
    return (F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(c, "yyyy-MM-dd"))
            .when(c.rlike(r"^\d{2}/\d{2}/\d{4}\z"), F.try_to_date(c, "dd/MM/yyyy")))


def start_date_kind(c: Column | str) -> Column:
    """``date``, ``immediate``, ``missing`` (null or blank) or ``unknown`` text."""
    c = _col(c)
    phrase = F.lower(F.trim(c))
    return (F.when(parse_start_date(c).isNotNull(), F.lit("date"))
            .when(phrase.isin(IMMEDIATE_PHRASES), F.lit("immediate"))
            .when(c.isNull() | (F.trim(c) == ""), F.lit("missing"))
            .otherwise(F.lit("unknown")))
