"""Functions for timestamps without a time zone (``TIMESTAMP_NTZ``).

Spark's ``to_timestamp``, ``date_format`` and ``date_trunc`` convert through the session time zone,
which shifts timestamps that fall in a daylight-saving gap. These expressions avoid those functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_DATETIME_PATTERN = _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

# Epoch seconds at the start of the years 1 and 10000.
_MIN_EPOCH_SECOND = -62_135_596_800
_END_EPOCH_SECOND = 253_402_300_800
_UNITS = {"s": ("SECOND", 1), "ms": ("MILLISECOND", 1000)}


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def to_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with optional fractional seconds, or return null if invalid."""
    matches_format = text.rlike(rf"\A{_DATETIME_PATTERN}(?:\.[0-9]+)?\z")
    return F.when(matches_format, text.try_cast("timestamp_ntz"))


def to_millisecond_time(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss.SSS`` timestamp, or return null if invalid."""
    matches_format = text.rlike(rf"\A{_DATETIME_PATTERN}\.[0-9]{{3}}\z")
    return F.when(matches_format, text.try_cast("timestamp_ntz"))


def to_compact_time(text: Column) -> Column:
    """Strictly parse a ``yyyyMMddHHmmss`` timestamp, or return null if invalid."""

    # Extracting fields arithmetically is much cheaper than slicing and reparsing the string.
    def extract_digits(width: int, shift: int) -> Column:
        leading_digits = F.call_function("div", text.try_cast("long"), F.lit(10**shift))
        return (leading_digits % 10**width).cast("int")

    time = F.try_make_timestamp_ntz(
        extract_digits(4, 10), *(extract_digits(2, shift) for shift in (8, 6, 4, 2, 0))
    )
    # The pattern rejects second 60, which Spark would roll over to the next minute.
    return F.when(text.rlike(rf"\A{_YEAR_PATTERN}[0-9]{{8}}[0-5][0-9]\z"), time)


def epoch_to_timestamp(ticks: Column, unit: str = "ms") -> Column:
    """Convert epoch time in ``"ms"`` or ``"s"`` to a timestamp, or null outside years 1 to 9999."""
    if unit not in _UNITS:
        raise ValueError(f"unit must be one of {sorted(_UNITS)}, not {unit!r}")
    unit_name, ticks_per_second = _UNITS[unit]
    in_range = ticks.between(
        _MIN_EPOCH_SECOND * ticks_per_second, _END_EPOCH_SECOND * ticks_per_second - 1
    )
    return F.when(in_range, F.timestamp_add(unit_name, ticks, _epoch()))


def epoch_millis(time: Column) -> Column:
    """Convert ``time`` to whole milliseconds since the Unix epoch."""
    return F.floor((time - _epoch()).cast("decimal(18, 6)") * 1000).cast("long")


def hour_start(time: Column) -> Column:
    """Truncate ``time`` to the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(time), time.cast("date").cast("timestamp_ntz")
    )


def year_month(time: Column, padded: bool = False) -> Column:
    """Return a year-month key such as ``20232``, or ``202302`` if ``padded``.

    Unpadded keys do not sort chronologically: ``202312`` comes before ``20232``.
    """
    month = F.month(time).cast("string")
    return F.concat(
        F.year(time).cast("string"), F.lpad(month, 2, "0") if padded else month
    )


def year_label(time: Column) -> Column:
    """Format the year as a four-digit string."""
    return F.lpad(F.year(time).cast("string"), 4, "0")


def month_number(time: Column) -> Column:
    """Return a month index that increases by one per calendar month."""
    return F.year(time) * 12 + F.month(time) - 1


def month_label(month_index: Column) -> Column:
    """Format a ``month_number`` index as ``yyyy-MM``."""
    year = F.floor(month_index / 12).cast("string")
    month = (month_index % 12 + 1).cast("string")
    return F.concat(F.lpad(year, 4, "0"), F.lit("-"), F.lpad(month, 2, "0"))
