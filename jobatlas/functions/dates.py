"""Parse and bucket posting dates, independently of the session and system time zones."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobatlas.functions.constants import collection_literal
from jobatlas.functions.text import ascii_lower

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

_MONTHS = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]
_YEAR = r"(?!0000)\d{4}"

# 1 January 1970 was a Thursday.
_DAYS_SINCE_MONDAY = 3


@dataclass(frozen=True)
class DateFormats:
    """Date formats to accept in addition to the standard RFC 2822 and ISO 8601 formats.

    ``fractions`` allows up to six fractional-second digits. ``zones`` maps extra RFC 2822 time zone names
    to offsets like '-0500'. ``patterns`` are Spark datetime patterns without a time zone, parsed as UTC.
    """

    fractions: bool = False
    zones: Mapping[str, str] = field(default_factory=dict)
    patterns: Sequence[str] = ()


# UTC offsets for standard and daylight saving time in the contiguous United States.
US_ZONES = {
    "EST": "-0500",
    "EDT": "-0400",
    "CST": "-0600",
    "CDT": "-0500",
    "MST": "-0700",
    "MDT": "-0600",
    "PST": "-0800",
    "PDT": "-0700",
}

STANDARD_DATES = DateFormats()
EXTENDED_DATES = DateFormats(fractions=True, zones=US_ZONES, patterns=("yyyy-MM-dd",))


def epoch_seconds(date_text: Column, formats: DateFormats = STANDARD_DATES) -> Column:
    """Parse a date string to Unix epoch seconds, returning null for malformed or invalid dates.

    Accepts 'Mon, 01 Jul 2024 09:30:00 GMT' (weekday optional; the zone may also be UTC or an offset like -0500),
    '2024-07-01T09:30:00+05:30' (a space may replace the T; Z or no zone means UTC), and any extra ``formats``.
    """
    text = F.trim(date_text)
    time_regex = r"\d\d:\d\d:\d\d" + (r"(?:\.\d{1,6})?" if formats.fractions else "")
    zone_regex = "|".join(["GMT", "UTC", r"[+-]\d{4}", *map(re.escape, formats.zones)])
    rfc2822_regex = rf"\A(?:[A-Za-z]{{3}}, *)?\d\d? [A-Za-z]{{3}} {_YEAR} {time_regex} (?:{zone_regex})\z"
    iso_regex = rf"\A{_YEAR}-\d\d-\d\d[T ]{time_regex}"
    text_with_zone = (
        F.when(text.rlike(rfc2822_regex), _rfc2822_to_iso(text, formats.zones))
        .when(text.rlike(rf"{iso_regex}(?:Z|[+-]\d\d:\d\d)\z"), text)
        .when(text.rlike(rf"{iso_regex}\z"), F.concat(text, F.lit("Z")))
    )
    fallbacks = [
        F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))
        for pattern in formats.patterns
    ]
    return F.coalesce(text_with_zone.try_cast("timestamp"), *fallbacks).cast("double")


def _rfc2822_to_iso(text: Column, zones: Mapping[str, str]) -> Column:
    date = F.ltrim(F.substring_index(text, ",", -1))
    day, month, year, time, zone = (
        F.substring_index(F.substring_index(date, " ", n), " ", -1) for n in range(1, 6)
    )
    month_number = F.array_position(
        collection_literal(_MONTHS, "array<string>"), ascii_lower(month)
    )
    offset = (
        F.coalesce(collection_literal(dict(zones), "map<string, string>")[zone], zone)
        if zones
        else zone
    )
    return F.concat_ws(" ", F.concat_ws("-", year, month_number, day), time, offset)


def week_number(seconds: Column) -> Column:
    """Convert epoch seconds to a sequential UTC week index, with weeks running Monday to Sunday."""
    return F.floor(
        (seconds + _DAYS_SINCE_MONDAY * SECONDS_PER_DAY) / (7 * SECONDS_PER_DAY)
    )


def week_start(week_index: Column) -> Column:
    """Return the date of the Monday that starts the given ``week_number``."""
    return F.date_from_unix_date(
        (F.try_multiply(week_index, F.lit(7)) - _DAYS_SINCE_MONDAY).try_cast("int")
    )


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(SECONDS_PER_HOUR)))
