"""Helpers for quoting SQL identifiers and literals."""

from collections.abc import Iterable, Mapping
from datetime import datetime


def identifier(name: str) -> str:
    """Quote a column name, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote a string value."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def literal_list(values: Iterable[str]) -> str:
    """Quote string values as a comma-separated list."""
    return ", ".join(map(literal, values))


def timestamp_ntz_literal(timestamp: datetime | None) -> str:
    """Build a ``TIMESTAMP_NTZ`` literal. ``F.lit`` would interpret the value in the system time zone."""
    return f"CAST({literal(timestamp.isoformat()) if timestamp else 'NULL'} AS TIMESTAMP_NTZ)"


def to_select_list(expressions: Mapping[str, str]) -> list[str]:
    """Convert ``{name: expression}`` to a select list."""
    return [
        f"{expression} AS {identifier(name)}"
        for name, expression in expressions.items()
    ]


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert ``{name: type}`` to a DDL schema string."""
    return ", ".join(
        f"{identifier(name)} {data_type}" for name, data_type in columns.items()
    )
