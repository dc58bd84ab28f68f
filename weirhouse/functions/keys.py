"""Hashed row keys. The keys are persisted, so their exact format must not change."""

from weirhouse.functions.sql import literal

# Placeholders that replace nulls in the hash input of each key type.
SURROGATE_KEY_NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"
OBSERVATION_KEY_NULL_PLACEHOLDER = "None"


def surrogate_key(*values: str) -> str:
    """Return the hex MD5 of the values cast to string and joined by ``-``. Null and empty strings hash differently."""
    parts = ", ".join(
        f"coalesce(string({value}), {literal(SURROGATE_KEY_NULL_PLACEHOLDER)})"
        for value in values
    )
    return f"md5(concat_ws('-', {parts}))"


def observation_key(town_id: str, extracted_at: str) -> str:
    """Return the hex MD5 of the town ID concatenated with the timestamp, formatted with six fractional digits or none."""
    # Spark drops trailing zeros from fractional seconds. A timestamp has 19 characters without them and 26 with all six.
    timestamp_str = f"string({extracted_at})"
    padded_timestamp = f"CASE WHEN length({timestamp_str}) > 19 THEN rpad({timestamp_str}, 26, '0') ELSE {timestamp_str} END"
    null_placeholder = literal(OBSERVATION_KEY_NULL_PLACEHOLDER)
    return f"md5(concat(coalesce(string({town_id}), {null_placeholder}), coalesce({padded_timestamp}, {null_placeholder})))"
