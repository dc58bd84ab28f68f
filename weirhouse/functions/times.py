"""Date and timestamp expressions. All timestamps are ``TIMESTAMP_NTZ``, so the session time zone has no effect."""

from weirhouse.functions.sql import literal, literal_list

LOCAL_ZONE = "America/Los_Angeles"

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# English month names in calendar order.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

_ISO_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?"
_MONTH_FIRST_PATTERN = r"(\d\d?)/(\d\d?)/(?!0000)(\d{4})( \d\d?:\d\d(?::\d\d)?)?"
_OFFSET_AND_ZONE_PATTERN = r"(?: *[+-]\d\d(?::?\d\d)?)? *..."

# Fast path: the common formats are fixed-width, and taking substrings is much faster than a regex replacement.
_PADDED_MONTH_FIRST_PATTERN = r"\d\d/\d\d/(?!0000)\d{4}(?: \d\d:\d\d(?::\d\d)?)?"
_ZONED_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d [+-]\d{4} ..."


def _full_match_pattern(pattern: str) -> str:
    return literal(rf"(?s)^(?:{pattern})\z")


def wall_time(text: str) -> str:
    """The time named by ISO (``2024-03-10T02:30``) or month-first (``3/10/2024 2:30``) text, else null.

    A date alone means midnight. The shape is checked first, as Spark's cast would also accept ``2015`` or a zone.
    """
    month = f"substr({text}, 1, 2)"
    day = f"substr({text}, 4, 2)"
    year = f"substr({text}, 7, 4)"
    iso_text = f"concat({year}, '-', {month}, '-', {day}, substr({text}, 11))"
    return (
        f"try_cast(CASE WHEN {text} RLIKE {_full_match_pattern(_PADDED_MONTH_FIRST_PATTERN)} THEN {iso_text} "
        f"WHEN {text} RLIKE {_full_match_pattern(f' *{_ISO_PATTERN} *')} THEN {text} "
        f"ELSE regexp_replace({text}, {_full_match_pattern(f' *{_MONTH_FIRST_PATTERN} *|.+')}, '$3-$1-$2$4') END AS TIMESTAMP_NTZ)"
    )


def parse_date(text: str) -> str:
    """Parse a date or timestamp string as a date, or return null if invalid."""
    return f"CAST({wall_time(text)} AS DATE)"


def parse_month_start(text: str) -> str:
    """Parse a date or timestamp string and truncate it to the first day of the month, or return null if invalid."""
    return f"trunc({parse_date(text)}, 'month')"


def parse_named_month_start(month_name: str, reference_date: str) -> str:
    """Return the first day of ``month_name`` in the year of ``reference_date``. Names must match ``MONTH_NAMES`` exactly."""
    month = f"int(nullif(array_position(array({literal_list(MONTH_NAMES)}), {month_name}), 0))"
    return f"make_date(year({reference_date}), {month}, 1)"


def parse_timestamp_ignoring_zone(text: str) -> str:
    """Parse a string such as ``2024-03-10 09:00:00 -0800 PST`` without applying the offset, or return null if invalid."""
    # The replacement reorders month-first dates to ISO order. Any other input gets two leading dashes, which are trimmed.
    fallback_pattern = _full_match_pattern(
        f" *(?:{_MONTH_FIRST_PATTERN}|({_ISO_PATTERN})){_OFFSET_AND_ZONE_PATTERN}|.+"
    )
    return (
        f"try_cast(CASE WHEN {text} RLIKE {_full_match_pattern(_ZONED_TIMESTAMP_PATTERN)} THEN left({text}, 19) "
        f"ELSE trim(LEADING '-' FROM regexp_replace({text}, {fallback_pattern}, '$3-$1-$2$4$5')) END AS TIMESTAMP_NTZ)"
    )


def utc_from_epoch(seconds: str) -> str:
    """Convert epoch seconds to a UTC timestamp."""
    return f"(TIMESTAMP_NTZ '1970-01-01 00:00:00' + ({seconds}) * INTERVAL '1' SECOND)"


def utc_to_local(utc_timestamp: str, zone: str = LOCAL_ZONE) -> str:
    """Convert a UTC timestamp to local time in ``zone``, accounting for daylight saving time."""
    return f"convert_timezone('UTC', {literal(zone)}, {utc_timestamp})"


def epoch_to_local(seconds: str, zone: str = LOCAL_ZONE) -> str:
    """Convert epoch seconds to local time in ``zone``."""
    return utc_to_local(utc_from_epoch(seconds), zone)


def local_date(seconds: str, zone: str = LOCAL_ZONE) -> str:
    """Convert epoch seconds to the local date in ``zone``."""
    return f"CAST({epoch_to_local(seconds, zone)} AS DATE)"
