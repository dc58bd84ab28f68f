"""Strict casts: a value that cannot be converted fails the query instead of becoming null."""

from weirhouse.functions import text, times
from weirhouse.functions.sql import identifier, literal

_INTEGRAL_TYPES = ("tinyint", "smallint", "int", "bigint")
_FLOATING_POINT_TYPES = ("float", "double")


def require_converted(column: str, cast_expr: str, target_type: str) -> str:
    """Wrap ``cast_expr`` to raise an error, naming the column and value, if a non-null value fails to convert."""
    value = identifier(column)
    message = f"concat({literal(f'Column {column} holds a value unfit for {target_type}: ')}, string({value}))"
    return f"CASE WHEN {value} IS NOT NULL THEN coalesce({cast_expr}, raise_error({message})) END"


def try_parse(value: str, target_type: str) -> str:
    """Parse a string as ``target_type``, or return null if invalid. Never rounds: ``2.5`` is not a valid integer."""
    if target_type == "string":
        return value
    if target_type in _INTEGRAL_TYPES:
        return f"try_cast({text.parse_integer(value)} AS {target_type})"
    if target_type in _FLOATING_POINT_TYPES:
        return f"CAST({text.number(value)} AS {target_type})"
    if target_type in ("date", "timestamp_ntz"):
        return f"CAST({times.wall_time(value)} AS {target_type})"
    if target_type == "boolean":
        return text.boolean(value)
    if target_type == "variant":
        return f"try_parse_json({value})"
    raise ValueError(f"Text cannot be read as {target_type}")


def parse(column: str, target_type: str) -> str:
    """Parse a string column as ``target_type``, failing on invalid values. Used by the loaders."""
    value = identifier(column)
    return (
        value
        if target_type == "string"
        else require_converted(column, try_parse(value, target_type), target_type)
    )


def convert(column: str, source_type: str, target_type: str) -> str:
    """Cast a column from ``source_type`` to ``target_type``. Used by the staging views.

    Unlike Spark's casts, fractional values are rounded to the nearest integer (ties to even) instead of truncated,
    and doubles are formatted without a trailing ``.0``.
    """
    value = identifier(column)
    if source_type == target_type:
        return value
    if target_type == "string":
        return (
            text.format_double(value) if source_type == "double" else f"string({value})"
        )
    if target_type in _INTEGRAL_TYPES + _FLOATING_POINT_TYPES:
        numeric_expr = (
            value
            if source_type in _INTEGRAL_TYPES + _FLOATING_POINT_TYPES
            else text.number(f"string({value})")
        )
        if target_type in _INTEGRAL_TYPES and source_type not in _INTEGRAL_TYPES:
            numeric_expr = f"rint({numeric_expr})"
        cast_expr = f"try_cast({numeric_expr} AS {target_type})"
        is_safe_cast = numeric_expr == value and target_type in _FLOATING_POINT_TYPES
        return (
            cast_expr
            if is_safe_cast
            else require_converted(column, cast_expr, target_type)
        )
    return require_converted(
        column, try_parse(f"string({value})", target_type), target_type
    )
