"""DuckDB reference implementations of the SQL expression builders.

Each package has an ``expected_sql`` module that defines the expected results of its queries in plain DuckDB SQL,
without regard for scalability. The tests compare the two engines. Raw tables must be registered as views of the same name.
"""

from weirhouse.functions.text import NULL_TOKENS
from weirhouse.functions.times import LOCAL_ZONE, MONTH_NAMES

_TIME_FORMATS = [
    "%Y-%m-%d",
    "%Y-%m-%d %H:%M",
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%d %H:%M:%S.%f",
    "%m/%d/%Y",
    "%m/%d/%Y %H:%M",
    "%m/%d/%Y %H:%M:%S",
]


def nullify_null_tokens(text: str) -> str:
    """Replace null tokens with null."""
    return f"(CASE WHEN {text} NOT IN {NULL_TOKENS} THEN {text} END)"


def sanitize_column_name(name: str) -> str:
    """Convert a header name or key to a safe column name."""
    return rf"regexp_replace({name}, '[^\pL\pN_]+', '_', 'g')"


def parse_integer(text: str) -> str:
    """Parse a string as an integer, or return null if invalid."""
    return rf"(CASE WHEN regexp_full_match({text}, ' *[+-]?\d+ *') THEN TRY_CAST({text} AS BIGINT) END)"


def number(text: str) -> str:
    """Parse a string as a finite double, or return null if invalid."""
    return (
        rf"(CASE WHEN regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') "
        f"AND isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END)"
    )


def infer_type(text: str) -> str:
    """Build an aggregate expression that returns the name of the narrowest type for a string column."""
    return f"""CASE WHEN count({text}) = 0 THEN 'double'
        WHEN count({parse_integer(text)}) = count({text}) THEN 'bigint'
        WHEN count({number(text)}) = count({text}) THEN 'double'
        WHEN bool_and(lower({text}) IN ('true', 'false')) THEN 'boolean' ELSE 'string' END"""


def format_double(value: str) -> str:
    """Format a double without a trailing ``.0``. DuckDB itself switches to scientific notation at 1e16, not 1e15."""
    return rf"""(CASE WHEN abs({value}) >= 1e15 AND abs({value}) < 1e16
        THEN regexp_replace(printf('%.15e', {value}), '\.?0*e', 'e')
        ELSE regexp_replace({value}::VARCHAR, '\.0$', '') END)"""


def non_detect(result: str) -> str:
    """Check whether a laboratory result is a non-detect."""
    return f"(trim({result}, ' ') LIKE '<%' OR upper(trim({result}, ' ')) = 'ND')"


def wall_time(text: str) -> str:
    """Parse a string as a wall-clock timestamp, or return null if invalid."""
    pattern = r" *(\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d+)?)?)?|\d\d?/\d\d?/\d{4}( \d\d?:\d\d(:\d\d)?)?) *"
    parsed = f"try_strptime(left(replace(trim({text}), 'T', ' '), 26), {_TIME_FORMATS})"
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN {parsed} END)"


def parse_month_start(text: str) -> str:
    """Parse a timestamp string and truncate it to the first day of the month."""
    return f"date_trunc('month', {wall_time(text)})::DATE"


def parse_named_month_start(month_name: str, year_text: str) -> str:
    """Return the first day of ``month_name`` in the year of the timestamp string ``year_text``."""
    return f"make_date(year({wall_time(year_text)}), list_position({list(MONTH_NAMES)}, {month_name}), 1)"


def utc_time(seconds: str) -> str:
    """Convert epoch seconds to a UTC timestamp."""
    return f"make_timestamp({seconds} * 1000000)"


def local_time(utc_timestamp: str) -> str:
    """Convert a UTC timestamp to local time."""
    return f"timezone('{LOCAL_ZONE}', timezone('UTC', {utc_timestamp}))"


def distance_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Compute the great-circle distance in kilometres."""
    return f"""(2 * 6371 * asin(sqrt(least(1, sin(radians({lat_b} - {lat_a}) / 2) ** 2
        + cos(radians({lat_a})) * cos(radians({lat_b})) * sin(radians({lon_b} - {lon_a}) / 2) ** 2))))"""
